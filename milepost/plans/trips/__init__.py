"""Jobs that process completed trips."""
