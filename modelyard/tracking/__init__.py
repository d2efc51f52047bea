"""Experiments, runs, metrics and the model registry, stored as regular tables."""
