"""Corpus preparation for language model training.

Operators take DataFrames of documents with an integer `doc_id` and a `text` column. Null text is
treated as empty. Output columns overwrite input columns of the same name; other columns do not
affect an operator. Intermediate tables are written to `spark.checkpoint.dir`, so results survive
executor loss.
"""
