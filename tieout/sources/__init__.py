"""Scans of the landing zone: files, report choice, decoding and cell grids."""
