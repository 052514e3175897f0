"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and reads only the columns listed in its docstring. Operators that
add columns overwrite any input column of the same name and pass all others through unchanged.
"""
