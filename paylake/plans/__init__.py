"""Layer plans: bronze ingestion, silver validation, gold aggregation and the full refresh."""
