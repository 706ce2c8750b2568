"""Readers for the landed tables and catalog response pages."""
