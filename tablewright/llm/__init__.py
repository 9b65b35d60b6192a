"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Each text is processed in full, and null text is treated as an empty string.
- Operators that evaluate individual documents preserve all input rows and columns and add their own
  output columns, overwriting input columns of the same name. All other operators read only the
  columns they specify.
- Intermediate tables are written to the shared directory of ``tablewright.workspace``, so no result
  depends on any single executor.
"""
