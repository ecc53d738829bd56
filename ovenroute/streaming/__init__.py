"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive days late and must not be dropped, so no job sets a watermark. Windowed counts
are small enough for Spark's state store. Per-order state would grow there without bound, so it is
kept in stored tables, and each micro-batch reads only the affected ID range partitions.
"""
