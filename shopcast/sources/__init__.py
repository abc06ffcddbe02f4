"""Readers for the project's tables and files."""
