"""Streaming runtime: jobs, result tables, watermark tracking and listeners."""
