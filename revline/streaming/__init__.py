"""Incremental maintenance of revenue tables from streams of raw rows."""
