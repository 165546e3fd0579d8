"""Readers with declared schemas, line parsers and result writers."""
