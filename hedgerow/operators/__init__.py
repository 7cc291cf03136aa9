"""Lazy DataFrame transformations that perform no I/O and trigger no Spark jobs."""
