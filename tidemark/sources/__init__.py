"""Readers of the landing folder: the file manifest, sale lines, registers and stored tables."""
