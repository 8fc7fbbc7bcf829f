"""Structured Streaming jobs that incrementally update staging, maps and summaries."""
