"""Readers for stored tables, text lines and CSV datasets."""
