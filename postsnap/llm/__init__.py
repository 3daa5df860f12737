"""Corpus preparation for language-model training, as distributed Spark jobs.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to a folder of tables.
"""
