"""Structured Streaming jobs. Each stores its checkpoint and output in one folder.

A job restarted with the same folder resumes from its checkpoint with exactly-once semantics.
None of the jobs uses a watermark, so late data is never dropped.
"""
