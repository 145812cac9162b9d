"""Data quality checks, profiling and remediation for the sources, rejects and audit log."""
