"""Jobs that compare tickers with each other: correlations, portfolios and chart patterns."""
