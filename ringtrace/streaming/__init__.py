"""Structured Streaming jobs over delivered files and the change feed.

Each job takes an input stream and an output directory and returns a ``StreamJob``. The directory holds
the checkpoints and results, so a job recreated with the same directory resumes from its last checkpoint.
"""
