"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring and tokenization.

Text operators read the ``doc_id`` and ``text`` columns. Reporting operators return only their own
output columns, while filters pass through all other input columns, regardless of name.
"""
