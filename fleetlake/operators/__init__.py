"""Batch operators: DataFrame transformations and jobs that modify a store."""
