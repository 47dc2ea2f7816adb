"""Relational operators of the feature and validation jobs."""
