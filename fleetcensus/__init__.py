"""Vehicle-registry snapshots on Spark: ingestion, conforming, history and fleet metrics."""

__version__ = "0.1.0"
