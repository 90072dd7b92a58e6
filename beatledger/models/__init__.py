"""Machine learning jobs for predictions, forecasts, themes and outlier scores."""
