"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a stream and a directory for its tables and checkpoint, runs with the given
``Pace``, and returns its main table. Rerunning with the same directory resumes from the
checkpoint. No job sets a watermark, so late data is never dropped.
"""
