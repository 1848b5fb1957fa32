"""Readers, writers and file system utilities."""
