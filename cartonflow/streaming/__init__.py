"""Continuous versions of the print and response jobs."""
