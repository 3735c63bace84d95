"""Continuous versions of ingestion and scoring over landing CSV lines."""
