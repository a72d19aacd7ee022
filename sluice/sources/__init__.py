"""Readers and writers at the edges: topics, JDBC tables and polls, Parquet tables, generators."""
