"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Document operators require an integer ``doc_id`` column and
a ``text`` column; web page operators require ``page_id``, ``url`` and ``html``. The following
rules apply to all operators, in addition to those in each operator's documentation:

- Null text is treated as an empty string. Input text is never truncated, regardless of length.
- Every input row gets a result, even if its id is null or duplicated. Null ids sort last.
- Extra input columns are ignored regardless of their names. Operators that filter or rewrite
  documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
