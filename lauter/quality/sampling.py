"""Deterministic sampling for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, xxhash64

from lauter.operators.joins import join_groups
from lauter.operators.ranking import top_k_per_group
from lauter.operators.summaries import count_by
from lauter.plans.gold import TYPE_KEY


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum, numbered by ``draw``.

    Rows are ranked by a seeded hash of their unique ``key``, so the sample does not depend on
    input order. ``weight`` is the number of input rows that each sampled row represents.
    """
    sample = top_k_per_group(df, strata, [xxhash64(lit(seed), key), key], size, "draw")
    stratum_sizes = count_by(df, strata, into="stratum_size")
    weight = col("stratum_size") / least(col("stratum_size"), lit(size))
    return join_groups(sample, stratum_sizes, strata).withColumn("weight", weight)


def sample_for_checking(silver: DataFrame, size: int = 20) -> DataFrame:
    """Sample up to ``size`` breweries per type and country, so rare groups are reviewed too."""
    sample = stratified_sample(silver, TYPE_KEY, "id", size)
    return sample.select(*TYPE_KEY, "draw", "id", "name", "stratum_size", "weight")
