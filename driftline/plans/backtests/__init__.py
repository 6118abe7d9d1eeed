"""Portfolio backtests on externally supplied, simulated and historical prices."""
