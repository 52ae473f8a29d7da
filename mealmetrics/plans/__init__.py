"""The queries, as lazy functions from DataFrames to a DataFrame."""
