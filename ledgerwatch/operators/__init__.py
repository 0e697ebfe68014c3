"""DataFrame-to-DataFrame operators: decoding, changelogs, joins, rules, metrics."""
