"""Readers of landed tables, export files and workbooks, and writers of result tables."""
