"""Generate referral alerts from results and reports that arrive on separate feeds.

Either side can arrive arbitrarily late, so a stream-stream join would keep every report in state
indefinitely and send all of a report's results to one executor. Both sides are buffered in tables
instead. Results are removed from the buffer once alerted, and batch joins can split a skewed key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmart.operators.joins import broadcast_keys_if_small, broadcast_if_small
from labmart.sources import Store, Transaction
from labmart.sources.feeds import commit_batches, read_feed
from labmart.sources.layout import partition_by_key
from labmart.streaming.replay import replay_on_trial_store

ALERTS_TABLE = "red_flag_alerts"
PENDING_RED_FLAGS_TABLE = "red_flags_awaiting_report"
SEEN_REPORTS_TABLE = "reports_seen_by_alerts"

_RESULT_COLUMNS = ["result_id", "report_id", "biomarker_name", "value"]
_REPORT_COLUMNS = ["report_id", "patient_id", "lab_name", "report_date"]


def build_alerts(
    flagged_results: DataFrame, reports: DataFrame, red_flag_rules: DataFrame
) -> DataFrame:
    """Join flagged results to their reports and add the urgency of the matching rule, if any."""
    urgencies = broadcast_if_small(red_flag_rules.select("biomarker_name", "urgency"))
    return (
        flagged_results.join(reports, "report_id")
        .join(urgencies, "biomarker_name", "left")
        .select(*_RESULT_COLUMNS, *_REPORT_COLUMNS[1:], "urgency")
    )


def live_red_flag_alerts(store: Store, inbox: str) -> DataStreamWriter:
    """Append one row to ``red_flag_alerts`` per flagged result once its report has arrived."""
    results = read_feed(store.spark, inbox, "biomarker_results").filter("is_red_flag")
    results = results.withColumnRenamed("id", "result_id").select(_RESULT_COLUMNS)
    reports = read_feed(store.spark, inbox, "analysis_reports")
    reports = reports.withColumnRenamed("id", "report_id").select(_REPORT_COLUMNS)
    with store.transaction() as tx:
        tx.create(PENDING_RED_FLAGS_TABLE, like=results)
        tx.create(
            SEEN_REPORTS_TABLE, like=reports, layout=partition_by_key("report_id")
        )
        tx.create(
            ALERTS_TABLE,
            like=build_alerts(results, reports, tx.read("red_flag_thresholds")),
        )
    arrivals = results.unionByName(reports, allowMissingColumns=True)
    return commit_batches(store, ALERTS_TABLE, arrivals, _raise_alerts)


def stream_red_flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay results and reports as two separate streams and return the resulting alerts."""
    feeds = ("biomarker_results", "analysis_reports")
    return replay_on_trial_store(spark, data_dir, live_red_flag_alerts, *feeds).read(
        ALERTS_TABLE
    )


def _raise_alerts(tx: Transaction, arrivals: DataFrame) -> None:
    arrivals = tx.stage(arrivals)
    if arrivals.isEmpty():
        return
    is_result = F.col("result_id").isNotNull()
    new_reports = arrivals.filter(~is_result).select(_REPORT_COLUMNS)
    flagged_results = tx.read(PENDING_RED_FLAGS_TABLE).unionByName(
        arrivals.filter(is_result).select(_RESULT_COLUMNS)
    )
    report_ids = flagged_results.select("report_id")
    seen_reports = tx.read(
        SEEN_REPORTS_TABLE, tx.folders_for(SEEN_REPORTS_TABLE, report_ids)
    ).unionByName(new_reports)
    matched_reports = tx.stage(
        seen_reports.join(broadcast_keys_if_small(report_ids), "report_id", "left_semi")
    )
    tx.write(
        append={
            SEEN_REPORTS_TABLE: new_reports,
            ALERTS_TABLE: build_alerts(
                flagged_results, matched_reports, tx.read("red_flag_thresholds")
            ),
        },
        replace={
            PENDING_RED_FLAGS_TABLE: flagged_results.join(
                matched_reports, "report_id", "left_anti"
            )
        },
    )
