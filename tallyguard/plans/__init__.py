"""Batch jobs that read from the given input paths and write to the given output paths."""
