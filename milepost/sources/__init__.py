"""Data sources: input table definitions, CSV files, the catalog, databases and message topics."""
