"""Streaming tables that are updated continuously from the sources.

Records can arrive months late and must never be dropped, which rules out watermarks. Unbounded state is therefore
kept in warehouse tables instead of the state store, and each micro-batch reads only the partitions it needs.
"""
