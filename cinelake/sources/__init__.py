"""Readers and writers for input tables, source CSV files, stored tables and published results."""
