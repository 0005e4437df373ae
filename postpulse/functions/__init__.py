"""Column expressions: payload decoding, time parsing, keyword patterns and sentiment."""
