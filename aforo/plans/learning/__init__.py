"""Models that impute values missing from the sources."""
