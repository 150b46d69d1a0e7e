"""Operators that turn a raw text corpus into training data for language models.

They cover deduplication (``line_dedup``, ``suffix_dedup``, ``simhash``), benchmark text removal
(``decontamination``), document scoring (``quality``, ``toxicity``, ``language_id``), embedding
search (``neighbours``) and dataset assembly (``mixing``, ``sharding``).

Unless documented otherwise, each operator preserves all input rows and columns and appends its
output columns. An input column with the same name as an output column is overwritten; no other
column names are reserved.
"""
