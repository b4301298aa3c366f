"""Load landed CSV, NDJSON and Parquet files into typed, validated tables with full change history, using Spark."""
