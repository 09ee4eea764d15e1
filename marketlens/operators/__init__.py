"""Reusable DataFrame operators: behaviour aggregates, joins, as-of counts, mining, statistics, text, models."""
