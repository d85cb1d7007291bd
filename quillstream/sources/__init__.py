"""Readers for message tables, CSV exports and message topics."""
