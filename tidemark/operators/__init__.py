"""DataFrame-to-DataFrame operators: ordered scans, windows, joins, counts and market analytics."""
