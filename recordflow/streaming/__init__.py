"""Structured Streaming forms of the jobs, with batch-versioned result tables."""
