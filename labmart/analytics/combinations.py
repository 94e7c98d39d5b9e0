"""Frequent itemset mining of co-occurring biomarker deficiencies."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.operators.lineage import materialize
from labmart.schemas import BELOW_OPTIMAL
from labmart.sources import open_tables
from labmart.warehouse.population import get_measurements


def find_frequent_itemsets(
    measurements: DataFrame,
    min_reports: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find all sets of two or more biomarkers that are frequently low in the same report.

    ``support`` is the fraction of reports with a measurement that contain the set. ``lift`` is the
    ratio of that support to the support expected if the set's members were independent.
    """
    # Basket size is bounded by the catalog size, however many results a report has.
    low_biomarkers = F.collect_set(
        F.when(F.col("status") == BELOW_OPTIMAL, F.col("biomarker"))
    )
    baskets = materialize(
        measurements.groupBy("report_id")
        .agg(low_biomarkers.alias("items"))
        .select("items"),
        "deficiency-baskets",
    )
    num_reports = max(baskets.count(), 1)
    min_count = max(min_reports, ceil(num_reports * min_support))
    # FPGrowth rounds minSupport * num_reports up, so subtract 0.5 to get exactly min_count.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / num_reports))
    frequent_itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        F.col("freq") >= min_count
    )
    itemset_members = materialize(frequent_itemsets, "deficiency-sets").select(
        F.sort_array("items").alias("items"), "freq", F.explode("items").alias("member")
    )
    item_supports = itemset_members.filter(F.size("items") == 1).select(
        "member", (F.col("freq") / num_reports).alias("share")
    )
    support = F.col("freq") / num_reports
    return (
        itemset_members.filter(F.size("items") > 1)
        .join(item_supports, "member")
        .groupBy("items", "freq")
        .agg(F.product("share").alias("by_chance"))
        .select(
            F.array_join("items", " + ").alias("biomarkers"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("analyses"),
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )


def frequent_deficiency_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of biomarkers that are frequently low together, with their support and lift."""
    return find_frequent_itemsets(get_measurements(open_tables(spark, data_dir)))
