"""Spark ML models: feed-item forests, the image classifier and image embeddings."""
