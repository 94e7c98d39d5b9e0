"""Operators that turn a text corpus into training data for language models.

Nothing else in labmart imports this package. ``queries`` applies each operator to a folder of
tables, and README.md in this folder explains the methods.
"""
