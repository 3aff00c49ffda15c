"""Readers and writers of the market tables."""
