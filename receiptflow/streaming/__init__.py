"""Structured Streaming jobs: the canonical audit log, live receipt status, scan verdicts and the
command stream. Sources are folders that receive Parquet files; sinks and state live below the
shared checkpoint folder so that a restarted query neither loses nor repeats rows."""
