"""Preparation of text corpora for language-model training.

Each module holds one operator: a function of a documents DataFrame with
documented parameters.  ``queries`` applies them to the stored tables.
"""
