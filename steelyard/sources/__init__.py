"""Typed reads of the shop's tables, request-body parsing, and table writes."""
