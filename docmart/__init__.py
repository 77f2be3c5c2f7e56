"""PySpark pipelines that build keyed tables, data marts and reports from e-commerce document collections."""

__version__ = "0.1.0"
