"""Preparation of training data for language models: operators over documents, pages and vectors.

Nothing else in the library imports this package.  Every operator takes and returns
DataFrames and works on whole texts; ``queries`` applies each to its full table.
"""
