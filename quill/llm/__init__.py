"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator with a general interface; ``jobs`` applies the
operators to a folder of tables.  Nothing outside this subpackage imports it.
"""
