"""Reports on victim demographics."""
