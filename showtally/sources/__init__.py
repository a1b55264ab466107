"""Readers and writers for source tables, CSV files, published results and scratch storage."""
