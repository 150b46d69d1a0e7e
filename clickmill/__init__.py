"""Spark jobs that build training data from click logs, train models and run scoring."""

__version__ = "0.1.0"
