"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job stores its checkpoint and tables under ``output_dir`` and resumes from the checkpoint when
rerun with the same folder. By default it processes all available input and returns the stored
result; with a trigger interval in ``every`` (such as ``"5 minutes"``) it keeps running.
"""
