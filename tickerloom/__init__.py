"""Equity research on Apache Spark: from vendor feeds to reports, scores and walk-forward evaluation."""

__version__ = "0.2.0"
