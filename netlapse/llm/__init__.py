"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Other columns
are ignored or passed through unchanged, regardless of their names. A word is a run of characters
other than ASCII whitespace (space, tab, line feed, vertical tab, form feed, carriage return).
"""
