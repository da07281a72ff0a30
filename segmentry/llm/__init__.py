"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless stated otherwise:

- null text is treated as empty, and texts of any length are processed without truncation;
- a null ``doc_id`` is allowed and sorts last;
- reports have one row per input row, including duplicates, and are empty for empty input;
- extra columns are ignored by reports and passed through unchanged by filters, regardless of their names.
"""
