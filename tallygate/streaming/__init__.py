"""Structured Streaming jobs that incrementally update stored tables.

These jobs accept arbitrarily late data, so none of them sets a watermark. Results are independent of
batch size and arrival order, and each job resumes from its folder after a restart.
"""
