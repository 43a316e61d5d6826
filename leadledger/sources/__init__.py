"""Readers and writers for Parquet folders, the warehouse, landed report files and databases."""
