"""Message delivery and relay jobs."""
