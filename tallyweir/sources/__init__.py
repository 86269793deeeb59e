"""Readers and writers for declared tables, CSV files, paginated APIs and versioned output directories."""
