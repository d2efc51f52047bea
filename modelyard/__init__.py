"""Spark jobs for the tabular model lifecycle, from raw CSV ingestion to drift alerts."""

__version__ = "0.1.0"
