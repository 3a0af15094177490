"""DataFrame operators: dedup, filters, enrichments, aggregates, joins, models."""
