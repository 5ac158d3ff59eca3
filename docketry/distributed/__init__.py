"""Exact, skew-resistant joins, running totals, medians and connected components."""
