"""Continuous (Structured Streaming) and incremental (batch-per-day) upkeep of
the clean sales table and its reports."""
