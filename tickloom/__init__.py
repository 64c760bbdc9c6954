"""Market tick ingestion, storage, monitoring and analytics on Apache Spark."""

__version__ = "0.2.0"
