"""Operators that prepare text for language-model training.

Each module holds one operator as a function over DataFrames; `jobs.py`
applies them to the tables of a folder.  Nothing outside this package uses it.
"""
