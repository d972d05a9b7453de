"""Jobs that write to the warehouse: full, partial and incremental builds, and the daily run."""
