"""Build the asset dimension and portfolio fact tables from the raw history tables."""
