"""Deterministic sampling and splitting based on id hashes.

Seeded sampling in Spark depends on how the rows are partitioned. Hashing gives the same result
across clusters, file layouts and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 2
COHORT_FRACTIONS = (0.6, 0.2, 0.2)
SAMPLE_PERCENTS = (1, 5, 20, 50, 100)


def md5_hash32(sql_expr: str) -> Column:
    """Return the first 32 bits of a SQL string expression's MD5, reproducible in any engine."""
    return F.expr(f"bigint(conv(substring(md5({sql_expr}), 1, 8), 16, 10))")


def uniform_per_user(salt: str, seed: int = SEED) -> Column:
    """Hash `user_id` to a uniform value in [0, 1). Different salts give independent values."""
    return md5_hash32(f"concat('{salt}:{seed:d}:', user_id)") / float(2**32)


def is_sampled(fraction: float, seed: int = SEED) -> Column:
    """Return whether the user is in the sample. Smaller samples are subsets of larger ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the user fraction must lie between 0 and 1, not {fraction}")
    if fraction == 1:
        return F.col("user_id").isNotNull()
    return uniform_per_user("sample", seed) < fraction


def cohort(
    seed: int = SEED, shares: tuple[float, float, float] = COHORT_FRACTIONS
) -> Column:
    """Assign users to `train`, `validation` or `test` in approximately the given proportions."""
    if min(shares) < 0 or not math.isclose(sum(shares), 1):
        raise ValueError(
            f"cohort shares must not be negative and must add up to 1: {shares}"
        )
    train, validation, _ = shares
    uniform = uniform_per_user("split", seed)
    cohort_index = (uniform >= train).cast("int") + (
        uniform >= train + validation
    ).cast("int")
    return F.get(F.expr("array('train', 'validation', 'test')"), cohort_index)
