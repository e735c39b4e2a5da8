"""Column expressions shared by the operators; all built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Emit the rows of ``df`` through a generator so later filters stay above it.

    Catalyst pushes a filter on a computed column below the projection that
    computes it by inlining the expression; for expensive parsing (mail
    headers, JSON documents) that evaluates the parse again inside the filter.
    Filters on generator output are not pushed below the generator, so the
    parse runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
