"""Food-inspection data on Spark: ingest, score, publish, search and analyse."""

__version__ = "0.1.0"
