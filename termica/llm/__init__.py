"""Preparing text corpora and embeddings for model training, on Spark."""
