"""Models trained with Spark ML. Feature engineering and inference run on the executors."""
