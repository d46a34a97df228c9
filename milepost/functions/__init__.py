"""Text, time and geospatial column expressions, mergeable aggregates, and user-defined functions for SQL."""
