"""tidewater: web access-log, post-feed, text and online-learning jobs on Spark.

Every job is a plain function from DataFrame to DataFrame made of built-in
Spark expressions, so the same code runs on stored tables and on Structured
Streaming inputs.  See README.md for the catalogue of jobs.
"""

from tidewater.config import build_session, ensure_utc, work_dir

__all__ = ["build_session", "ensure_utc", "work_dir"]
