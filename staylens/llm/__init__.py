"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator that takes and returns DataFrames, and a query
function of (spark, folder) that applies it to a folder of Parquet tables.
"""
