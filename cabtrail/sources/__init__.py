"""Readers for the fleet's tables and for the live feed."""
