"""Helpers for building small tables and workbooks, and for comparing results."""
