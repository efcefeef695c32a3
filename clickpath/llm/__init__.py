"""Operators that turn a document collection into language-model training data.

Each module holds one operator with a general interface over DataFrames, and a
``*_job(spark, base)`` entry point that runs it over the tables in a folder.
"""
