"""Readers and writers for input tables, workbooks, the data lake layers and the SQL catalog."""
