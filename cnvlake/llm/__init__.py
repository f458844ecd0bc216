"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column; a vector table has `vec_id` and
`embedding`. Additional columns may have any name: operators either ignore them or pass them through unchanged.
Empty input always produces an empty result with the usual output schema.
"""
