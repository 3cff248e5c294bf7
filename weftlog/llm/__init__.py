"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and the job that runs
it over the tables of a data folder.  ``corpus_pipeline`` at the repository top chains
five of them.  Nothing else in the library imports this package.
"""
