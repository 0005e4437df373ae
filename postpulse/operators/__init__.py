"""Multi-row operators: dedup, ordering and ranking, aggregates, comment threads, scans."""
