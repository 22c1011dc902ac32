"""Readers and writers: Parquet tables, raw count lines, tagged text, versioned tables."""
