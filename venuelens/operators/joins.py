"""Joins for the two lopsided cases: a side that is probably small, and a key that may be hot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from venuelens.functions.text import ColumnOrName

BROADCAST_BYTES = 32 << 20
JOIN_SALTS = 256


def fits_broadcast(frame: DataFrame, max_bytes: int | None = None) -> bool:
    """Measure a cheap frame against the limit, which is `BROADCAST_BYTES` unless given."""
    size = frame.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size or 0) <= (BROADCAST_BYTES if max_bytes is None else max_bytes)


def broadcast_if_small(frame: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Mark a cheap frame for broadcast if it is measured to fit; else leave it to be shuffled."""
    return broadcast(frame) if fits_broadcast(frame, max_bytes) else frame


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a table with few rows per key, when one key may hold many of the facts.

    The facts of a key are dealt out over salts by `spread_by`. A lookup row is copied only to the
    salts that ask for it, so rare keys cost nothing extra.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salted = facts.withColumn("_salt", pmod(xxhash64(spread_by), lit(JOIN_SALTS)))
    copies = salted.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def with_summary(
    frame: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to each row the figures of its group; without keys, those of the single summary row."""
    if keys:
        return frame.join(summary, list(keys))
    figures = summary.select(struct(*summary.columns)).scalar()
    return frame.withColumn("_summary", figures).select(*frame.columns, "_summary.*")
