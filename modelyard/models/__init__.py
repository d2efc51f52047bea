"""Training, persistence and inference for Spark ML pipelines and externally trained models."""
