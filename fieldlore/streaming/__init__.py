"""Structured Streaming versions of the jobs, which update stored tables incrementally.

The entry points are in ``jobs``. Each processes all available data in micro-batches and returns
the stored result. When rerun with the same output folder, it resumes from its checkpoint, even
after a failure.

No watermarks are used, because late rows must not be dropped. Every merge uses keys and the rows'
own ordering columns, so duplicates, arrival order and batch boundaries do not affect the result.
"""
