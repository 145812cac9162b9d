"""Readers for stored tables, paginated endpoints, landed pages and text exports."""
