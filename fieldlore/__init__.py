"""Build and maintain the data dictionary of a large data catalog with Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources``
all I/O. ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

from fieldlore.session import build_session
from fieldlore.settings import Settings

__all__ = ["Settings", "build_session"]
