"""DataFrame operators: cleaning, classification, joins, reports, checks and scrubbing."""
