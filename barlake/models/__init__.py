"""Models trained on price bars: forecasts, segments, factors, regimes and anomalies."""
