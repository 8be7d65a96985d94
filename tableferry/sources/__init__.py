"""Data sources and sinks: extracts, live servers, dump files and published Parquet tables."""
