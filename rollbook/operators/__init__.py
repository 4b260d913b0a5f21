"""Reusable DataFrame operators, independent of any specific source or table."""
