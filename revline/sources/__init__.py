"""Scans, the clean daily series, current transactions, requests and sinks."""
