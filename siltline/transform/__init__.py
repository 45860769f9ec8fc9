"""Jobs that keep transformed tables in sync with raw tables."""
