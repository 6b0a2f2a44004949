"""Batch jobs that ingest, merge and publish tables.

Each job writes to named subdirectories of ``out`` and returns a summary of its output. If ``out`` is omitted, the job
uses a new directory under the session's shared scratch directory.
"""
