"""Prepare text corpora for language model training: filter, deduplicate, mix and encode.

Operators take and return DataFrames. They select only the columns they need, so extra input
columns never cause name collisions. The rest of the library does not depend on this package.
"""
