"""Input readers, and writers for tables, exports and intermediate results."""
