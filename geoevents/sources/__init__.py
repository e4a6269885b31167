"""Readers and writers: feed lines, captured CSV posts, event folders, sinks."""
