"""Jobs that maintain stored tables as corrections, deliveries and status updates arrive."""
