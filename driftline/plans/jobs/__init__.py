"""End-to-end forecast and backtest pipelines over price files, run individually or from a job list."""
