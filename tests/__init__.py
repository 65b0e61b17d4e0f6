"""Limit NumPy to one thread during tests, leaving the other cores for Spark."""

import os

os.environ.setdefault("OMP_NUM_THREADS", "1")
