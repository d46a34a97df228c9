"""Jobs that process a fleet's speed and odometer readings."""
