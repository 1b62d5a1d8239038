"""Column expressions: tokens, text decoding, batch and window arithmetic."""
