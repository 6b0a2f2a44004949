"""Structured Streaming jobs that incrementally maintain tables.

Readings may arrive months late and be redelivered at any time, so no job sets a watermark: it would drop late data
and let duplicates through. Deduplication state is instead kept in time-partitioned tables, from which each batch reads
only the dates it needs. Each job stores its tables and checkpoint under ``out`` and resumes from there on restart.
The tables and checkpoint must stay consistent, so always restore or move them together.
"""
