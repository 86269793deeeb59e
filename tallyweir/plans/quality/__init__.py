"""Data quality across all datasets."""
