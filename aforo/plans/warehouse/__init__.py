"""Jobs that create, refresh and publish the stored warehouse."""
