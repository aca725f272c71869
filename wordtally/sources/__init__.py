"""Readers for the input tables and for landed raw files."""
