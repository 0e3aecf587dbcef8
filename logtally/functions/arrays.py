"""Helpers for literals and local bindings in array expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(value)), data_type)


def bigint_array_literal(values: Sequence[int]) -> Column:
    return nested_literal(list(values), "array<bigint>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it for every element."""
    return transform(array(value), lambda x: func(x))[0]
