"""Readers for landed trip files, the landing manifest and layer tables."""
