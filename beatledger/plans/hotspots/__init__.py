"""Spatial and temporal clustering of incidents."""
