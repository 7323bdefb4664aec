"""Readers for landing zone files and exported tables."""
