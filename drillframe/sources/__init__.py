"""Readers and writers for Parquet tables, folder trees of documents, CSV, XML and job outputs."""
