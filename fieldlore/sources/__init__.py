"""I/O for stored tables, CSV and JSON files, paginated feeds, workbooks and remote services."""
