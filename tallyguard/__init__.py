"""Payment warehouse, fraud features, training and scoring as PySpark jobs."""
