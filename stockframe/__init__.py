"""Product-catalog and inventory jobs on Apache Spark."""

__version__ = "0.1.0"
