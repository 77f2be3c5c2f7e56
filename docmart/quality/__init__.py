"""Data quality checks for documents and loads, used in place of database constraints."""
