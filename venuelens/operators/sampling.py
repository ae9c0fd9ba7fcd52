"""Deterministic sampling that depends only on the rows and the seed.

`DataFrame.sample` and `randomSplit` sample per partition, so their results vary with the file
layout and their sizes are approximate. These operators instead order rows by a hash of their unique
64-bit ID. The hash is one-to-one on such IDs, so there are no collisions.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from venuelens.operators.quantiles import compute_distributions
from venuelens.operators.ranking import magnitude_band

SEED = 42


def seeded_sample(
    frame: DataFrame, id_col: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or all rows if there are fewer."""
    return frame.orderBy(_sampling_hash(id_col, seed)).limit(size)


def in_sample_fraction(
    frame: DataFrame, id_col: str, fraction: Fraction, seed: int = SEED
) -> Column:
    """Return a predicate that selects exactly `fraction` of the rows, rounded up.

    The hash threshold is found by counting, so rows are neither sorted nor shuffled. Hashes are
    uniformly distributed, so the counting buckets are made narrowest around the expected threshold.
    """
    row_hash = _sampling_hash(id_col, seed)
    expected_threshold = float(fraction - Fraction(1, 2)) * 2**64

    def get_bucket(column: str) -> Column:
        return magnitude_band(col(column) - expected_threshold, per_doubling=512)

    distribution = compute_distributions(frame, {"lot": row_hash}, get_bucket)["lot"]
    sample_size = math.ceil(distribution.size * fraction)
    return (
        row_hash <= distribution.values_at([sample_size - 1])[0]
        if sample_size
        else lit(False)
    )


def _sampling_hash(id_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), id_col)
