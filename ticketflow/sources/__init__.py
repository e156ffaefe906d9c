"""Sources and sinks: CSV files and text, Parquet datasets, the catalog, landing notifications."""
