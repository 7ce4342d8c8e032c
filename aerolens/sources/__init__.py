"""Where data comes from: topics, the archive lake, its commit log, tables."""
