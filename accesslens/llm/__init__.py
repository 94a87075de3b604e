"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to the tables of a corpus folder.
"""
