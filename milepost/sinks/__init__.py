"""Output sinks: tables with exactly-once micro-batch writes, slow receivers and key-value stores."""
