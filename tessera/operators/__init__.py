"""Reusable relational and learning operators."""
