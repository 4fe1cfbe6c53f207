"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames and the job that runs it over a
folder of tables.
"""
