"""Curation of text corpora for training language models.

The operators clean, score, deduplicate and mix a DataFrame of documents with an integer ``doc_id``
and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- the output has one row per input row, so duplicate input rows produce duplicate output rows;
- extra columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package. See its README for usage.
"""
