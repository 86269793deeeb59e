"""Batch jobs that write files. Each job writes only to new directories and has a CLI entry point."""
