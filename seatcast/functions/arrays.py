"""Column expressions for building, indexing and exploding arrays."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many elements, codegen for direct indexing is faster than an interpreted loop.
MAX_INLINE_ELEMENTS = 16


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal of the given element type in a single call, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_contiguous(indices: Sequence[int]) -> bool:
    """Return whether the indices are non-empty and consecutive, so a slice can select them."""
    return bool(indices) and list(indices) == list(range(indices[0], indices[-1] + 1))


def take(array: Column, indices: Column) -> Column:
    """Select the elements at the 0-based indices given by another array column."""
    # The outer transform binds the array, so its expression is evaluated once and not per element.
    selected = F.transform(
        F.array(array), lambda a: F.transform(indices, lambda i: F.get(a, i))
    )
    return selected[0]


def select_elements(array: Column, indices: Sequence[int]) -> Column:
    """Select the elements at fixed 0-based indices, in the given order."""
    if is_contiguous(indices):
        return F.slice(array, indices[0] + 1, len(indices))
    if 0 < len(indices) <= MAX_INLINE_ELEMENTS:
        return F.array(*(array[index] for index in indices))
    return take(array, array_literal(indices, "int"))


def map_lookup(mapping: Mapping[str, object], value_type: str, key: Column) -> Column:
    """Look up a key in a small map literal with values of the given type."""
    return F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")[key]


def explode_literal_rows(schema: str, rows: Iterable[Sequence]) -> Column:
    """Explode literal rows. Unlike a list of structs, this adds no generated code."""
    names = [field.split()[0] for field in schema.split(",")]
    return F.inline(
        array_literal((dict(zip(names, row)) for row in rows), f"struct<{schema}>")
    )


def explode_key_values(mapping: Mapping, key_col: str, value_col: str) -> Column:
    """Explode a mapping into one row per entry, with columns ``key_col`` and ``value_col``."""
    entries = [
        F.struct(F.lit(key).alias(key_col), value.alias(value_col))
        for key, value in mapping.items()
    ]
    return F.inline(F.array(*entries))
