"""Readers that turn landed payloads into typed DataFrames."""
