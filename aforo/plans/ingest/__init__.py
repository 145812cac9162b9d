"""Ingestion of landed pages and text exports into the staging tables."""
