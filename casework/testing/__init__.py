"""Helpers for checking queries against expected results."""
