"""Jobs that load the star schema and maintain its derived tables."""
