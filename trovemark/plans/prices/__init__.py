"""Price series analytics: trends, data quality checks and cross-item comparisons."""
