"""Column expressions: zero filling, cursor text, and typed parsing of raw feed text."""
