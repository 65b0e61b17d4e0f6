"""Readers and writers for stored tables, CSV, key-value exports, web pages and job outputs."""
