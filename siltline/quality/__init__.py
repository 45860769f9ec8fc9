"""Data quality checks and audits that reconcile layers and explain discrepancies."""
