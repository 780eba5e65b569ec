"""Geospatial analysis of brewery locations."""
