"""Operators that turn raw documents and web pages into language-model training data.

The rest of the library never imports this package. Its jobs are defined in ``jobs``.

All operators handle edge cases the same way, unless their docstring says otherwise:

- Each input row produces one output row, even with duplicate rows, duplicate ids or null ids.
- Input columns pass through. An output column overwrites an input column of the same name.
- Null text is treated as empty. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Results do not depend on row order or partitioning.
"""
