"""The snowflake schema: dimensions, facts, rejects, views and the data dictionary."""
