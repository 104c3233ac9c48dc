"""Exact window, rank and join operations for skewed data, where one key may hold a third of all rows."""
