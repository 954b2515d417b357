"""Structured Streaming jobs.

They take the same arguments as the batch jobs, plus a trigger config, ``pace``. Checkpoints are
stored under ``out_dir``, so rerunning a job with the same directory resumes it where it stopped.
"""
