"""Monte Carlo price forecasts for every symbol."""
