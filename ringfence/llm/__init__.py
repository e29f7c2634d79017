"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Unless documented otherwise, each operator takes a DataFrame
with an integer ``doc_id`` and a string ``text`` column and follows these rules:

* Null text is treated as empty, and long texts are never truncated.
* Each input row produces one output row, including duplicates and rows with null IDs. Empty input gives empty output.
* Other columns pass through, except that an output column replaces an input column of the same name.
"""
