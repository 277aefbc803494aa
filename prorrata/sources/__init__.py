"""Readers for the raw inputs: stored tables, delimited and JSON files, workbooks and
stored web-service responses."""
