"""Incremental versions of the running totals over arriving trip files."""
