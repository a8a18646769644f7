"""Structured Streaming versions of the jobs.

Each query keeps its checkpoint in the same store as its tables and can be stopped and restarted at any point without
losing or duplicating data. No watermarks are used, so late data is always processed.
"""
