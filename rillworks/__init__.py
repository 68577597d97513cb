"""Event-stream analytics on Spark Structured Streaming."""

from rillworks.session import build_session
from rillworks.streaming.job import Job, Malformed, UnsoundJobError
from rillworks.streaming.tables import Console

__all__ = ["Console", "Job", "Malformed", "UnsoundJobError", "build_session"]
