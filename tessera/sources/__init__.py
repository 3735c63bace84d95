"""Readers, writers and raw-line parsing of the input feeds."""
