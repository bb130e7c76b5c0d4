"""Portfolio valuation, performance and risk reports."""
