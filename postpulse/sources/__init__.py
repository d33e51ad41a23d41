"""Readers and writers: landed tables, the message topic, Parquet history and stores."""
