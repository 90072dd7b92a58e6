"""Police station coverage analysis and location planning."""
