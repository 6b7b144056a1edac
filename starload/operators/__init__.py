"""DataFrame -> DataFrame operators: cleaning, joins, keyed picks, checks, sketches."""
