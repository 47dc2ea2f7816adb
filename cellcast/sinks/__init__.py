"""Sinks: CSV training logs, fold models and their manifest."""
