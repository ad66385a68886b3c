"""Data sources and sinks: raw text files, Parquet folders and the study store."""
