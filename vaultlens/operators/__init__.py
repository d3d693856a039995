"""Operators: cleaning views, aggregates, ratios, risk and breakdowns."""
