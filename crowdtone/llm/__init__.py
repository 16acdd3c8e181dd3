"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

All operators take a DataFrame with at least ``doc_id`` and ``text``, and follow these conventions:

* Null text is treated as empty, and text is never truncated.
* Ids may be null or duplicated. When selecting the smallest id, nulls sort last and ties are broken
  by a hash of the text.
* Other columns pass through regardless of name, unless an output column overwrites them.
* Empty input produces an empty result with the usual schema.
"""
