"""Operators that turn web pages and documents into training data for language models.

Each operator selects only the columns it needs, so extra columns never collide with its own. Null text is
treated as empty. IDs are expected to be unique, but null and duplicate IDs are passed through: a row is
identified by the composite key of ID and text. Rows, words and shingles are compared by 64-bit hash.

Nothing else in the library depends on this package.
"""
