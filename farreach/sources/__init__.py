"""Readers for text files and tables, and storage for job outputs."""
