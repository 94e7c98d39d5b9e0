"""Reproducible random sampling for spot checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.sources import open_tables


def sample_without_replacement(
    df: DataFrame, key_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows uniformly without replacement, numbered from 1 in ``pick``.

    Rows are ranked by a hash of the seed and the unique ``key_col``, so the sample is independent
    of row order and partitioning, and each task emits only its local top ``size`` rows.
    """
    sort_key = F.sha2(F.concat_ws(":", F.lit(seed), key_col), 256).alias("lot")
    sampled_df = df.select(sort_key, "*").orderBy("lot").limit(size)
    sorted_rows = F.sort_array(F.collect_list(F.struct("*"))).alias("winners")
    return (
        sampled_df.agg(sorted_rows)
        .select(F.posexplode("winners"))
        .select((F.col("pos") + 1).alias("pick"), "col.*")
        .drop("lot")
    )


def random_patient_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of patients for manual review, deterministic for a given seed."""
    patients = open_tables(spark, data_dir).read("patients")
    return sample_without_replacement(
        patients.select("id", "pseudonym"), "id", size, seed
    )
