"""Text corpus preprocessing for language-model training.

Each operator is a DataFrame transformation in its own module; ``jobs`` applies them to a directory of
tables. Nothing outside this package depends on it.

Unless documented otherwise, document operators handle edge cases as follows.

- Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD. Long texts are never truncated.
- Each input row produces one output row, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra input columns are dropped unless listed in ``keep``. An output column overwrites a kept column of the same name.
"""
