"""Table maintenance jobs for read performance: statistics, clustering, compaction and caching."""
