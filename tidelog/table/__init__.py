"""Table folders written by this library: layout, commits, appends and writer settings."""
