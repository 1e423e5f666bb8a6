"""Whole jobs composed from the operators: landing, validation, reports, restarts."""
