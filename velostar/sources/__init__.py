"""Readers for the raw inputs: trip rows, ZIP archives, fetch logs and weather documents."""
