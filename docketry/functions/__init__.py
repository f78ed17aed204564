"""Column expressions for text, search terms, IDs, paths, timestamps and binary photo content."""
