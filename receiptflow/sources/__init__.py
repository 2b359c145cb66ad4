"""Table sources and sinks: Parquet ledger folders and headed CSV interchange files."""
