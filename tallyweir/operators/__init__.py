"""Dataset-agnostic DataFrame transformations that take column names as arguments.

Every operator assumes that keys may be heavily skewed. Rows are therefore pre-aggregated before a shuffle, and window
functions only run over partitions of bounded size, with the bound stated in the operator's docstring.
"""
