"""Predict the probability that a patient's next analysis raises a red flag, to prioritise retests.

The model is a logistic regression on the patient's demographics and results from earlier dates.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.models.common import HOLDOUT_START_DATE, DECIMAL_PLACES, save_model
from labmart.schemas import ABOVE_OPTIMAL, BELOW_OPTIMAL
from labmart.sources import Tables, Transaction, trial_store
from labmart.warehouse.population import get_analyses, get_results_with_thresholds

RISKS_TABLE = "red_flag_risks"
FITS_TABLE = "red_flag_risk_fits"

REG_PARAM = 0.01


def build_risk_features(tables: Tables) -> DataFrame:
    """Build ``features`` for each report of a known patient, using only strictly earlier history.

    History is pre-aggregated by patient and date, so each window has at most one row per day.
    """
    report_counts = (
        get_results_with_thresholds(tables)
        .groupBy("report_id")
        .agg(
            F.count("*").alias("results"),
            F.count_if("is_red_flag").alias("flagged_results"),
            F.count_if(F.col("status").isin(BELOW_OPTIMAL, ABOVE_OPTIMAL)).alias(
                "off_band"
            ),
        )
    )
    reports = get_analyses(tables)
    daily_counts = (
        reports.join(report_counts, "report_id", "left")
        .groupBy("patient_id", "report_date")
        .agg(
            F.count("*").alias("prior_reports"),
            F.count_if("has_red_flags").alias("flagged_reports"),
            *(F.sum(name).alias(name) for name in report_counts.columns[1:]),
        )
    )
    history_window = (
        Window.partitionBy("patient_id")
        .orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = daily_counts.withColumns(
        {
            name: F.coalesce(F.sum(name).over(history_window), F.lit(0))
            for name in daily_counts.columns[2:]
        }
    )
    features = [
        _smoothed_log_odds(
            "flagged_reports", "prior_reports", prior_hits=0.5, prior_misses=2.5
        ),
        _smoothed_log_odds(
            "flagged_results", "results", prior_hits=0.5, prior_misses=19.5
        ),
        _smoothed_log_odds("off_band", "results", prior_hits=5, prior_misses=10),
        F.col("prior_reports") == 0,
        F.col("age"),
        F.col("age").isNull(),
        F.col("sex") == "M",
    ]
    return reports.join(history, ["patient_id", "report_date"]).select(
        "report_id",
        "patient_id",
        "prior_reports",
        "has_red_flags",
        "report_date",
        F.array(*(F.coalesce(f.cast("double"), F.lit(0.0)) for f in features)).alias(
            "features"
        ),
    )


def fit_red_flag_risk(
    tx: Transaction, hold_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on reports before ``hold_out_from`` and store the ``risk`` of each holdout report.

    Appends the model path, holdout ROC AUC and calibration metrics to ``red_flag_risk_fits``.
    With no training data, every risk defaults to 0.5.
    """
    reports = tx.stage(build_risk_features(tx)).withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("has_red_flags").cast("double"),
        }
    )
    is_holdout = F.col("report_date") >= hold_out_from
    train_df = reports.filter(~is_holdout).dropna(subset="label")
    if train_df.isEmpty():
        model_path = None
        scored_df = reports.filter(is_holdout).withColumn("risk", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=REG_PARAM).fit(train_df)
        model_path = save_model(tx, "red_flag_risk", model)
        risk = F.round(vector_to_array("probability")[1], DECIMAL_PLACES)
        scored_df = model.transform(reports.filter(is_holdout)).withColumn("risk", risk)

    eval_df = scored_df.dropna(subset="label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        eval_df
    )
    metrics = eval_df.agg(
        F.lit(model_path).cast("string").alias("model_path"),
        F.count("*").alias("held_out_reports"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("flagged_share"),
    )
    risks = scored_df.select(
        "report_id", "patient_id", "prior_reports", "has_red_flags", "risk"
    )
    tx.write(append={FITS_TABLE: metrics}, replace={RISKS_TABLE: risks})
    return tx.read(RISKS_TABLE)


def red_flag_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout report's red-flag probability, predicted as of the previous day."""
    with trial_store(spark, data_dir).transaction() as tx:
        return fit_red_flag_risk(tx)


def _smoothed_log_odds(
    hits_col: str, total_col: str, prior_hits: float, prior_misses: float
) -> Column:
    """Return log odds smoothed with pseudo-counts, so short histories shrink towards the prior."""
    return F.log(
        (F.col(hits_col) + prior_hits)
        / (F.col(total_col) - F.col(hits_col) + prior_misses)
    )
