"""Text preprocessing for language model training: filtering, deduplication, scanning and tokenization.

Operators take either a DataFrame with ``doc_id`` and ``text`` columns or a single text column. ``queries`` applies
each operator to a directory of tables. The rest of the library does not depend on this package.
"""
