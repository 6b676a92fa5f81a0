"""Fleet telemetry on Spark: ingest, minute rollups, table maintenance, dashboards and analytics."""
