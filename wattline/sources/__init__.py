"""Readers and writers: landed CSV exports, stored Parquet layers, checked
appends, safe overwrites and partition-wise replacement."""
