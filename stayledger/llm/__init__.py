"""Operators that turn raw documents into training data for language models.

Each operator is a module of DataFrame transformations; `queries` applies them to the tables in a
folder. The rest of the library does not depend on this package.
"""
