"""Runnable jobs and reports over the input tables, one function per result."""
