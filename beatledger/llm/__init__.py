"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input returns an empty DataFrame with the usual output schema;
- extra columns are passed through, except that an output column overwrites an input column of the same name.

The rest of the library does not depend on this package.
"""
