"""Data quality checks, and the quality gate that blocks publishing a build to dashboards until they all pass."""
