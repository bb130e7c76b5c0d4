"""Mark-to-market valuation of a collectibles portfolio on Apache Spark."""

__version__ = "0.1.0"
