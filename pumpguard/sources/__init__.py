"""Readers and writers: landed tables, sample CSV folders and the prediction store."""
