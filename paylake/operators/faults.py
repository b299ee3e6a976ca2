"""Seeded fault injection for exercising the quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.hashing import uniform
from paylake.functions.money import money


def inject_faults(df: DataFrame, row_key: list[Column], amount: str = "amount", rate: float = 0.03,
                  factor: int = 50, seed: int = 42) -> DataFrame:
    """Corrupt a seeded share ``rate`` of amounts: half negated, half multiplied by ``factor``.

    Each row draws from a hash of (seed, row key), so the same seed corrupts the
    same rows at any parallelism.  ``row_key`` must identify a row (for landed
    files: the file and the line's position in it).  Adds ``fault``
    ('none', 'negated', 'spiked') and ``faulted_amount`` (spikes rounded to cents).
    """
    u = uniform(seed, 1, *row_key)
    fault = (F.when(u < rate / 2, F.lit("negated")).when(u < rate, F.lit("spiked")).otherwise(F.lit("none")))
    a = money(amount)
    faulted = (F.when(F.col("fault") == "negated", -a)
               .when(F.col("fault") == "spiked", F.round(a * F.lit(factor), 2))
               .otherwise(a)).cast("double")
    return df.withColumn("fault", fault).withColumn("faulted_amount", faulted)
