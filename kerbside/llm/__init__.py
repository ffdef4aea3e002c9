"""Text corpus preprocessing for language model training.

Operators resolve their inputs by column name, such as ``doc_id`` and ``text``. *Report* operators
return a fixed schema and ignore all other input columns. *Filter* and *rewrite* operators preserve
the input columns, regardless of their names. Null text is always treated as an empty string.
"""
