"""Operators that turn a text corpus into training data for language models.

They read only their required columns, so extra columns are allowed. Rows are identified by ID and
text together: null or duplicate ``doc_id`` values are valid, and every input row gets a result.
"""
