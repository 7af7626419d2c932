"""Transformations that build each warehouse table from its upstream tables: staging, then core, then analytics."""
