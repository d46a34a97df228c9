"""Jobs that process a fleet's position fixes."""
