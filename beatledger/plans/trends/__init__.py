"""Hourly, daily and monthly trends in report counts."""
