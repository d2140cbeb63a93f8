"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null ``doc_id`` is preserved and sorts last.
- Duplicate rows each produce an identical result.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Added columns overwrite existing columns of the same name;
  functions that only filter documents return the input columns unchanged.

The rest of the library does not depend on this subpackage.
"""

from afterward.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
