"""Preparation of training text: extraction, scoring, deduplication, privacy, tokens and archives.

Each module holds one operator as functions from DataFrames to DataFrames,
and the query that runs it over the tables of a folder.
"""
