"""Preparation of text corpora for language-model training, as Spark jobs over a documents table.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each one to a folder
of tables. Texts are read whole and NULL texts count as empty.
"""
