"""Column expressions for the text, names, identifiers and keywords of publication records."""
