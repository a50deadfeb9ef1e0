"""Helpers that avoid repeatedly building or evaluating expensive expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_columns_once(**columns: Column) -> Column:
    """Wrap named ``columns`` for a ``select`` so downstream filters do not re-evaluate them."""
    return evaluate_fields_once(
        F.struct(*(value.alias(name) for name, value in columns.items()))
    )


def evaluate_fields_once(struct: Column) -> Column:
    """Expand a struct's fields in a ``select`` using a single-row generator.

    The optimizer inlines a regular column's expression into downstream filters, once per
    reference. Generator output is not inlined.
    """
    return F.inline(F.array(struct))


def array_literal(values: list, data_type: str) -> Column:
    """Build one literal from a long or nested list, avoiding ``lit``'s per-element JVM calls."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
