"""Models fitted on Spark aggregates, stored as tables and scored as column expressions."""
