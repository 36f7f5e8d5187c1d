"""Preparation of text, pages, chats and vectors for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies the operators
to whole tables under a data folder.  Nothing else in the library imports
this subpackage.
"""
