"""Case closure rates and time to closure by police area."""
