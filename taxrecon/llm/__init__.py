"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames of documents or web pages;
``queries`` applies them to the corpus tables with production parameters.
"""
