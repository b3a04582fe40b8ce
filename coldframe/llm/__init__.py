"""Text corpus preparation for LLM training: filtering, deduplication, search and tokenization.

Operators read the columns ``doc_id`` and ``text`` (for pages: ``page_id``, ``url`` and ``html``).
Nothing else in the library depends on this package.
"""
