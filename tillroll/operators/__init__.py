"""Reusable relational building blocks over the retail tables."""
