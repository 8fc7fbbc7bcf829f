"""Batch jobs that read a source, apply operators and write a sink."""
