"""Task configuration files and multi-job pipelines."""
