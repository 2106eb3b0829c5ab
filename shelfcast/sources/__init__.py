"""Readers for the chain's tables, drop folders, CSV exports and Excel workbooks."""
