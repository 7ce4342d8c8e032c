"""Where results go: the lake, topics, report folders, receivers and the console."""
