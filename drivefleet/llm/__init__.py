"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames; `jobs` has one ready query per operator
over a folder of tables.
"""
