"""Statistical and ML models. Feature aggregation and training run on the cluster, using the full dataset."""
