"""DataFrame operators: distributed ranking and deciles, score bands, decile
reports, evaluation metrics, category statistics, sampling, data quality,
approximate aggregates, feature drift and synthetic labels."""
