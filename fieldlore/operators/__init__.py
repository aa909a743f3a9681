"""DataFrame transformations. Their only table I/O is on scratch tables.

``frames``, ``joins``, ``patches``, ``sequences``, ``graphs``, ``similarity`` and ``classifier``
have no dictionary-specific logic. Each remaining module implements the business rules of one job.
"""
