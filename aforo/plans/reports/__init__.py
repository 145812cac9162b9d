"""Reports on capacity by provider, location and time."""
