"""Models fitted to historical returns, as alternatives to constant drift and volatility."""
