"""Analyses beyond the standard ranking: growth, timing, supply, ranking sensitivity and forecasts."""
