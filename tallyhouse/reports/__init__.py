"""Reporting queries for dashboards.

Like a model, a report declares its input tables through its parameter names, so ``Models.apply`` can run it on
materialized marts or directly on the sources. Lookback windows have no upper bound, so they include future-dated rows.
"""
