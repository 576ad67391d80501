"""DataFrame operators: filters and reshaping, joins, aggregates, windows and
top-k, set operations, chart scales, text search and graph analytics."""
