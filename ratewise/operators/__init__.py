"""Reusable DataFrame operators: split, effects, tuning, profiles, joins, recommendations."""
