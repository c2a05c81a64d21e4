"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents; ``jobs`` applies
them to the tables of a folder.
"""
