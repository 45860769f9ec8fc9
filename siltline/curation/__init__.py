"""Jobs that transform ingested study data into master, result and reporting tables."""
