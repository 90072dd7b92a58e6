"""Ingestion of source files and delivered extracts, and table exports."""
