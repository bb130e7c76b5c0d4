"""Data cleansing for manually entered item names."""
