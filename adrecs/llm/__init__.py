"""Operators for preparing text as training data, and the jobs that apply them.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to a folder of tables.  Nothing else in the library
imports this subpackage.
"""
