"""Batch jobs that populate a warehouse: extract, load staging, build the model, or all three in one run."""
