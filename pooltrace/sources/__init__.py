"""Readers: landed tables of raw lines, raw files, and written output tables."""
