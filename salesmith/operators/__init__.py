"""DataFrame-to-DataFrame operators: ordering, numbering, joins, checks, sketches."""
