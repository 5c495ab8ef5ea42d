"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: a function of Spark DataFrames with its own general interface, and
a thin job over a folder of tables that returns the operator's result as one row per document (or
page, or piece). A ``documents`` table has the columns doc_id, text, lang, source and n_chars; only
the columns that an operator names are read, so further columns never clash with its own.
"""
