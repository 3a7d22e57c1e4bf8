"""Reusable DataFrame transformations designed to tolerate key skew."""
