"""Jobs that populate the lake: bronze loads, silver and gold models, data quality checks, and the full refresh."""
