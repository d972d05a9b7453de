"""Warehouse models: staging (cleaning), intermediate (joins) and marts.

Each model is a plain function that takes DataFrames and returns a DataFrame. Its parameters are named after its
upstream tables and models, so lineage needs no separate declaration; see ``catalog``.
"""
