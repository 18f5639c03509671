"""Streaming jobs that update stored results as files, records and messages arrive.

Each ``start_`` function takes a streaming DataFrame and a dedicated folder for its output and
checkpoint. A job restarted with the same folder resumes from that checkpoint.
"""
