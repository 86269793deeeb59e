"""Operators that turn a raw text corpus into training data for language models. See ``README.md`` in this folder.

Nothing else in the library imports this package. All operators follow these conventions:

* Null text is treated as an empty string, and texts are never truncated.
* A text is never split across tasks, so a task's memory usage scales with the longest text it processes.
* An operator that adds columns overwrites existing columns of the same name and preserves all others.
* Duplicate rows are processed like any other rows and produce identical results.
* Results don't depend on how the input is partitioned.
"""
