"""Readers for the input tables and parsers for their text formats."""
