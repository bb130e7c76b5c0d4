"""Machine learning models that estimate values not available in the tables."""
