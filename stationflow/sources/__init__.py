"""Readers for Parquet tables, CSV files, the message broker and archived message logs."""
