"""DataFrame operators: filters, enrichments, joins, versions, merges and ordering."""
