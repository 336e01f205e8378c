"""Readers and writers. All paths are Hadoop paths, so any Hadoop-compatible file system works."""
