"""Jobs that ingest landed files into bronze tables, tracking lineage and schema drift."""
