"""Row- and table-level operators: filters, joins, aggregates, deduplication."""
