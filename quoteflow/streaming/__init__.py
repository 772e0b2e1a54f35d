"""Structured Streaming jobs: incremental history loads and incremental band alerts.

Landed quote responses and feed files are read as file streams in landing order. Each job drives
its micro-batches through ``foreachBatch`` with the same DataFrame operators as the batch jobs, and
keeps its own checkpoint, so a stopped job resumes where it stopped and a replayed micro-batch
changes nothing.
"""

__all__ = [
]
