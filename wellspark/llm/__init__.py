"""Preparing text corpora for training language models, as Spark jobs.

Quality rules, exact and near-duplicate removal, language identification, personal
data and secret scans, main-text extraction, mixing, sharding and packing.  Each
module holds one operator with its own docstring; ``jobs`` runs the operators on the
tables of a folder.
"""
