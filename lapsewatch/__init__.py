"""Visitor churn analytics on Apache Spark: from a session log to published churn scores."""

__version__ = "0.1.0"
