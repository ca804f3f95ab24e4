"""Typed scans of the shop tables, request parsing and committed writes."""
