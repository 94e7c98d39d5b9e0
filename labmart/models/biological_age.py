"""Estimate biological age from an analysis's biomarker values and the patient's age and sex.

A ridge regression predicts the offset from chronological age using each biomarker's band position.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.numbers import is_true
from labmart.functions.scoring import effective_band
from labmart.models.common import (
    HOLDOUT_START_DATE,
    DECIMAL_PLACES,
    build_feature_index,
    collect_sparse_entries,
    save_model,
    stage_features,
)
from labmart.operators.joins import broadcast_if_small
from labmart.sources import Transaction, trial_store
from labmart.warehouse.population import (
    get_results_with_thresholds,
    get_patient_demographics,
)

PREDICTIONS_TABLE = "biological_age_predictions"
FITS_TABLE = "biological_age_fits"

# Clip values to this many band widths from the band midpoint, so typos cannot dominate the fit.
MAX_DEVIATION = 1.5
MIN_BAND_WIDTH = 0.1

# Imputed when age is missing. These reports are much noisier, so they get a low sample weight.
ASSUMED_AGE = 45
UNKNOWN_AGE_WEIGHT = 0.02

REG_PARAM = 0.05

# Age, a missing-age indicator and two one-hot sex features precede the biomarker features.
NUM_DEMOGRAPHIC_FEATURES = 4


def build_age_features(tx: Transaction, biomarkers: DataFrame) -> DataFrame:
    """Build ``features`` for every report. Missing biomarkers default to the band midpoint."""
    low, high = effective_band(F.col("optimal_min"), F.col("optimal_max"))
    width = F.greatest(F.abs(high - low).cast("double"), F.lit(MIN_BAND_WIDTH))
    deviation = (
        F.col("value").cast("double") - (low + high).cast("double") / 2
    ) / width
    clipped = F.greatest(
        F.least(deviation, F.lit(MAX_DEVIATION)), F.lit(-MAX_DEVIATION)
    )
    deviations = (
        get_results_with_thresholds(tx)
        .filter(F.col("value").isNotNull())
        .join(broadcast_if_small(biomarkers), F.col("biomarker") == F.col("name"))
        .groupBy("report_id", "index")
        .agg(F.avg(clipped).alias("value"))
        .groupBy("report_id")
        .agg(collect_sparse_entries())
    )
    age, sex = F.col("age"), F.col("sex")
    reports = (
        tx.read("analysis_reports")
        .withColumnRenamed("id", "report_id")
        .join(get_patient_demographics(tx), "patient_id", "left")
        .join(deviations, "report_id", "left")
        .withColumn("base_age", F.coalesce(age, F.lit(ASSUMED_AGE)))
        .select(
            "report_id",
            "report_date",
            "biological_age",
            "age",
            "sex",
            "base_age",
            "cells",
        )
    )
    demographics = [
        F.col("base_age"),
        age.isNull(),
        is_true(sex == "M"),
        is_true(sex == "F"),
    ]
    demographic_entries = [
        F.struct(F.lit(index).alias("index"), value.cast("double").alias("value"))
        for index, value in enumerate(demographics)
    ]
    entries = F.concat(F.array(*demographic_entries), F.coalesce("cells", F.array()))
    return stage_features(
        tx, reports, entries, NUM_DEMOGRAPHIC_FEATURES + biomarkers.count()
    )


def fit_biological_age(
    tx: Transaction, hold_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on reports before ``hold_out_from`` and store predictions for the holdout set.

    Appends the model path, biomarkers, and holdout MAE of the model and of a chronological-age
    baseline to ``biological_age_fits``. With no training data, predictions use that baseline.
    """
    biomarkers = build_feature_index(
        tx.read("biomarker_thresholds"), "name", first=NUM_DEMOGRAPHIC_FEATURES
    )
    reports = build_age_features(tx, biomarkers)
    label = F.col("biological_age").cast("double")
    is_holdout = F.col("report_date") >= hold_out_from
    train_df = reports.filter(~is_holdout & label.isNotNull()).select(
        "features",
        (label - F.col("base_age")).alias("label"),
        F.when(F.col("age").isNull(), UNKNOWN_AGE_WEIGHT)
        .otherwise(1.0)
        .alias("weight"),
    )
    if train_df.isEmpty():
        model_path = None
        scored_df = reports.filter(is_holdout).withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(regParam=REG_PARAM, weightCol="weight").fit(train_df)
        model_path = save_model(tx, "biological_age", model)
        scored_df = model.transform(reports.filter(is_holdout))

    predicted_age = F.round(F.col("base_age") + F.col("prediction"), DECIMAL_PLACES)
    metrics = scored_df.dropna(subset=["biological_age", "age"]).agg(
        F.lit(model_path).cast("string").alias("model_path"),
        F.count("*").alias("held_out_reports"),
        F.avg(F.abs(predicted_age - label)).alias("model_error"),
        F.avg(F.abs(F.col("age") - label)).alias("baseline_error"),
    )
    predictions = scored_df.select(
        "report_id", "biological_age", predicted_age.alias("predicted_age")
    )
    biomarker_names = biomarkers.agg(F.sort_array(F.collect_list("name"))).scalar()
    fit_summary = metrics.withColumn("biomarkers", biomarker_names)
    tx.write(append={FITS_TABLE: fit_summary}, replace={PREDICTIONS_TABLE: predictions})
    return tx.read(PREDICTIONS_TABLE)


def biological_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and, if available, stored biological age of each holdout report."""
    with trial_store(spark, data_dir).transaction() as tx:
        return fit_biological_age(tx)
