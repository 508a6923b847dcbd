"""Readers, writers, schema checks and session views."""
