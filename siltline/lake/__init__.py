"""Lakehouse storage: layers, tables and the control logs that make jobs restartable."""
