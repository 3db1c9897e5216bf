"""Readers and writers for landing folders, CSV files, workbooks, tables and the catalog."""
