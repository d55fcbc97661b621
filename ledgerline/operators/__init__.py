"""DataFrame operators: records, deduplication, summaries and profiles."""
