"""Inputs: stored tables, captured HTTP bodies, the live HTTP feed, generators, replay."""
