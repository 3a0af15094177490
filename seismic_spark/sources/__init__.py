"""Sources and sinks: Parquet tables, catalog CSV, raw feed files, event services."""
