"""Prepare a text corpus for training language models.

The operators take and return DataFrames. ``jobs`` applies each one to a directory of tables.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* documents have the composite key ``(doc_id, text)``, and null is a valid ID;
* a *report* returns one row per input row, including duplicates, with only the report's columns;
* a *filter* preserves all input columns, regardless of their names;
* empty input produces an empty result with the usual schema.
"""
