"""Operators for preparing language-model training text at scale.

Each module holds one operator: a function from a DataFrame of documents to a
DataFrame.  :mod:`tallyline.llm.jobs` binds the operators to a folder of
tables with production parameters.  Nothing outside this package imports it.
"""
