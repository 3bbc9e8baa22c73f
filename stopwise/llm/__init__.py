"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators handle
edge cases as follows:

* Null text is treated as an empty string. Text is never truncated, whatever its length.
* Rows with a null id are dropped, because no result could reference them.
* All other rows are counted individually, including duplicates.
* Columns that the operator does not read are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""
