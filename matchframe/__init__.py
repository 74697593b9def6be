"""League and match analytics on Apache Spark: feed ingestion, game forecasts and playoff odds."""

__version__ = "0.2.0"
