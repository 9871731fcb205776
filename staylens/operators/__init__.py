"""Reusable DataFrame operators: the split, joins, top-k, medians, components, pairs, merges."""
