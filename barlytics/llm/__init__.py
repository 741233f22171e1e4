"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames. They work on whole texts and whole
tables, and keep nothing that grows with the data on the Spark driver.
"""
