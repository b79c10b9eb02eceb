"""Readers and parsers for the rating tables, raw rating lines and zip drops."""
