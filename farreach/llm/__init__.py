"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators read the columns ``doc_id`` (an integer) and ``text``. They accept null and duplicate ids, null and empty
texts, and empty DataFrames. Reporting operators return one row per input row with only their own output columns.
Operators that filter or rewrite documents pass all other columns through, regardless of their names.
"""
