"""Readers, parsers and validation for the rating history, the catalogue and delivered files."""
