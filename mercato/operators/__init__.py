"""Reusable DataFrame -> DataFrame operators (joins, windows, ordering, ranking, metrics)."""
