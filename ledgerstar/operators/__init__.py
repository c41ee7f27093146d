"""Reusable relational steps: selection, keys, joins, dimensions, merges and graph walks."""
