"""Declared schemas, readers for topic dumps and tables, and topic writers."""
