"""Tallyhouse: an online shop's data warehouse, built as Spark jobs."""
