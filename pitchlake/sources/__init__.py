"""Readers, the partitioned event store, message decoding and publishing."""
