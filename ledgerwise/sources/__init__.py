"""Sources and sinks: reading raw tables, writing cleaned tables, keyed merges."""
