"""Batch jobs that chain the operators through Parquet: densify, align, build graphs."""
