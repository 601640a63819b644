"""Computing expensive per-row expressions exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds columns that later filters and projections must not re-evaluate.

    Catalyst substitutes an aliased expression into every filter pushed below
    its projection, so an expensive expression (JSON parsing, array lambdas)
    referenced several times would run several times per row.  Columns that
    come out of a one-row ``inline`` generator are new attributes: filters on
    them stay above the generator and the expressions run once.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(packed)))
