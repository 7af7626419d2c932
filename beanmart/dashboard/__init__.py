"""Datasets for the market dashboard: headline KPIs, charts, map, ranking and drill-down."""
