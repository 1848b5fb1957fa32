"""Rejected rows recovered from the text logs of old runs."""
