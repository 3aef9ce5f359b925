"""Structured Streaming versions of the batch jobs, reading from file sources.

No query uses a watermark, so late data is never dropped. Each query checkpoints to a directory on
shared storage and resumes from it. Micro-batch processing is idempotent.
"""
