"""Reusable distributed DataFrame transformations, independent of any specific table."""
