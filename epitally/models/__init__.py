"""Statistical and ML models of case curves: trends, forecasts, early warnings and clustering."""
