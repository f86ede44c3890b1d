"""Readers for landing tables and parsers for the raw responses and files they contain."""
