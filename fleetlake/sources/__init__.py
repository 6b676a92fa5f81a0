"""Data sources: exported Parquet tables, the JSON message feed and historical data replay."""
