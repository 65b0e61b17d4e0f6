"""Streaming queries that incrementally update result tables as input files arrive.

No stream uses a watermark, because late data must always be included. Results are independent of
arrival order and micro-batch boundaries, and a stream restarted with the same output location
resumes where it stopped.
"""
