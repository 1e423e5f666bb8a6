"""Outputs: the console and the search index."""
