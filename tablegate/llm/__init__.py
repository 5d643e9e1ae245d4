"""Text corpus preparation for language model training.

- Filtering: ``fertility`` (tokenizer-based quality rules), ``language`` and ``line_quality``.
- Deduplication: ``near_duplicates`` (words), ``edit_fingerprints`` (characters) and ``repeats`` (passages).
- Training format: ``transcripts``, ``bpe``, ``packing`` and ``token_files``.
- ``jobs`` runs these operators on a directory containing a ``documents`` table.

Operators read the ``doc_id`` and ``text`` columns. Null text is treated as empty, IDs may be null or duplicated,
and each row is a separate document. A ``with_...`` operator adds one column, named by ``into``, replacing any
existing column with that name. All other columns pass through unchanged, regardless of their names.

Unlike the rest of the library, this package runs Python on the executors, always on Arrow batches. No other part
of the library imports it.
"""
