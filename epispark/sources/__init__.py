"""Sources and sinks: stored tables, snapshot files, feed files."""
