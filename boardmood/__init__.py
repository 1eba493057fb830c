"""Forum sentiment analytics on Apache Spark: from archived pages to dashboard metrics."""

__version__ = "0.1.0"
