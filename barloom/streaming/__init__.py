"""Streaming jobs. Rerunning a job with the same output directory resumes it."""
