"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. ``queries`` applies each operator to its input table.

Document operators require the columns ``doc_id`` (an integer) and ``text``, and follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A document is identified by (``doc_id``, ``text``). Null is a valid id, rows with the same id but different
  text are distinct documents, and duplicate rows get identical results.
- Extra columns do not affect an operator. When they are passed through, an output column overwrites any input
  column with the same name.
- Empty input produces an empty result with the usual schema.
"""
