"""Structured Streaming jobs: incremental flight statistics, late-row
quarantine, and incremental ingest of landed used-car files.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it stopped without reading a finished file twice; sinks are written so a
replayed micro-batch leaves the same result.
"""
