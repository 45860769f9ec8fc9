"""Siltline: configuration-driven ingestion and curation of lakehouse tables on Apache Spark."""

__version__ = "0.1.0"
