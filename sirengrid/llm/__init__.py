"""Operators for preparing the text that language models are trained on.

Each module holds one operator as functions on DataFrames, and one job of
``(spark, data_dir)`` that applies it to a whole table.  Jobs on documents read
``documents`` (doc_id, text, lang, source, n_chars) and return digests by
``doc_id`` next to or instead of the operator's full output.
"""
