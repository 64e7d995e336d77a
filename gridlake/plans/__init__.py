"""Queries that start from a folder of change topics and return DataFrames."""
