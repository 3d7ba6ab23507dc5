"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator that takes and returns DataFrames: quality scoring and
rules, duplicate removal, tokenising, conversation building, URL filters, benchmark
decontamination, token storage, toxicity scoring, vector search, whitening and
fill-in-the-middle texts.  ``queries`` applies them to the
tables of a data folder.
"""
