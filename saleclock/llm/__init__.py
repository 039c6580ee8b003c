"""Operators that prepare a text corpus for language model training.

They filter, deduplicate, mix, tokenize, pack, shard and archive documents. Each takes and returns
DataFrames; `jobs` applies them to a directory of tables. The rest of the package does not depend
on them.
"""
