"""Whole jobs composed from the operators, and per-query entry points."""
