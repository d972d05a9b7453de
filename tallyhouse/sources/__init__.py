"""Schemas for the shop's source tables and the jobs that ingest them into the warehouse."""
