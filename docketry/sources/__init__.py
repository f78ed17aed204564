"""Readers and writers for input tables, the store, page files, exports and scratch space."""
