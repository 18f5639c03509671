"""Readers and writers for DBF deliveries, Parquet tables and relational databases."""
