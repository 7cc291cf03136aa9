"""Readers for input tables and storage for derived tables."""
