"""Relational building blocks the queries are assembled from."""
