"""Reusable DataFrame operators: grouping and ranking, splits, metrics, sketches,
feature preparation, model fitting and cell reshaping."""
