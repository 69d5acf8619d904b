"""Text corpus preparation for language-model training: extract, filter, deduplicate, mix and pack.

Operators take and return DataFrames. Those that add columns preserve all others, and an added
column replaces an input column of the same name.
"""
