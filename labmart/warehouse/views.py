"""Aggregate views over the star schema and Spark SQL temporary view registration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.operators.joins import broadcast_if_small
from labmart.sources import Tables, open_tables
from labmart.sources.catalog import DEFICIENCY_FREQUENCY_SQL, DEFICIENCY_VIEW
from labmart.warehouse.star import (
    dim_biomarker,
    fact_measurement,
    is_published,
    read_star,
)


def build_deficiency_view(fact: DataFrame, biomarkers: DataFrame) -> DataFrame:
    """Return how often each measured biomarker was stored as below optimal, highest rate first."""
    return fact.sparkSession.sql(
        DEFICIENCY_FREQUENCY_SQL, fact=fact, biomarkers=biomarkers
    )


def build_daily_view(fact: DataFrame, biomarkers: DataFrame) -> DataFrame:
    """Count measurements, analyses, below-optimal results and red flags by date and biomarker."""
    names = biomarkers.select("biomarker_key", F.col("name").alias("biomarker"))
    return (
        fact.join(broadcast_if_small(names), "biomarker_key")
        .groupBy("date_key", "biomarker")
        .agg(
            F.count("*").alias("measurements"),
            F.count_distinct("analysis_uuid").alias("analyses"),
            F.sum("is_below_optimal").alias("below_optimal"),
            F.sum("is_red_flag").alias("red_flags"),
        )
    )


def register_views(tables: Tables) -> None:
    """Create a temporary view for each star schema table and for ``vw_deficiency_frequency``."""
    star = read_star(tables)
    fact = star["fact_biomarker_measurement"]
    biomarkers = star["dim_biomarker"]
    if not is_published(tables):
        # No surrogate keys are stored and the view does not need them, so join on the name instead.
        unkeyed_df = dim_biomarker(tables.read("biomarker_thresholds"))
        biomarkers = unkeyed_df.withColumn("biomarker_key", F.col("name"))
        fact = fact_measurement(
            tables.read("biomarker_results"), star["fact_analysis"], biomarkers
        )
    for name, df in (
        *star.items(),
        (DEFICIENCY_VIEW, build_deficiency_view(fact, biomarkers)),
    ):
        df.createOrReplaceTempView(name)


def deficiency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank biomarkers by below-optimal rate, highest first. Ties share a rank.

    The star schema tables and ``vw_deficiency_frequency`` stay registered for further SQL queries.
    """
    register_views(open_tables(spark, data_dir))
    # An unpartitioned window is safe here because the view has only one row per biomarker.
    rank = F.rank().over(Window.orderBy(F.desc("pct_below_optimal")))
    ranked_df = spark.table(DEFICIENCY_VIEW).withColumn("position", rank)
    return ranked_df.orderBy("position", "biomarker")
