"""Readers for the tables and for folders of real workbook files."""
