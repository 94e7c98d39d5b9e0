"""Overview dashboard panels that display raw scraped values."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.scoring import red_flag_colour
from labmart.monitoring.samples import get_latest_values, filter_unlabelled_samples
from labmart.operators.frames import get_max_timestamp
from labmart.sources import open_tables, trial_store

OVERVIEW_PANELS_TABLE = "overview_panels"
DEFAULT_LOOKBACK = timedelta(minutes=30)

# Metrics displayed in single-value panels.
CURRENT_VALUE_METRICS = (
    "ingestions_total",
    "red_flags_total",
    "oltp_analyses_total",
    "warehouse_fact_rows_total",
    "redflag_rate",
    "pg_up",
)

# Maps each series in the volume chart to its source metric.
VOLUME_METRICS = {
    "analyses": "oltp_analyses_total",
    "biomarker_results": "oltp_biomarker_results_total",
}


def filter_recent_samples(
    samples: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return samples from ``now - lookback`` to ``now``, inclusive.

    ``now`` defaults to the latest sample timestamp.
    """
    now = now or get_max_timestamp(samples, "ts")
    return samples.filter(F.col("ts").between(now - lookback, now))


def get_current_values(samples: DataFrame) -> DataFrame:
    """Return the latest value per metric and instance, with its ``display`` colour or status."""
    metric, value = F.col("metric"), F.col("value")
    status = F.when(value == 0, "DOWN").when(value == 1, "UP")
    colour = red_flag_colour(value)
    display = F.when(metric == "redflag_rate", colour).when(metric == "pg_up", status)
    return get_latest_values(
        filter_unlabelled_samples(samples, *CURRENT_VALUE_METRICS)
    ).withColumn("display", display)


def build_volume_chart(samples: DataFrame) -> DataFrame:
    """Pivot the volume metrics to one row per instance and scrape. Missing values stay null."""
    series_columns = [
        F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(series_name)
        for series_name, metric in VOLUME_METRICS.items()
    ]
    return (
        filter_unlabelled_samples(samples, *VOLUME_METRICS.values())
        .groupBy("instance", "ts")
        .agg(*series_columns)
    )


def overview_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of the single-value overview panels as of the latest sample."""
    with trial_store(spark, data_dir).transaction() as tx:
        tx.replace(
            OVERVIEW_PANELS_TABLE,
            get_current_values(filter_recent_samples(tx.read("metric_samples"))),
        )
    return tx.read(OVERVIEW_PANELS_TABLE)


def volume_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis and result counts each instance reported over the last 30 minutes."""
    return build_volume_chart(
        filter_recent_samples(open_tables(spark, data_dir).read("metric_samples"))
    )
