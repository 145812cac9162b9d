"""Writers for the warehouse, restartable tables, databases and the audit log."""
