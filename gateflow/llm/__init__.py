"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames and works on whole texts.  The
``*_job`` functions apply one operator to the tables in a folder.
"""
