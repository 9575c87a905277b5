"""Training-data preparation for text corpora: filtering, deduplication, masking and encoding.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to the corpus tables of a folder.
"""
