"""Score, store, warehouse and monitor blood-test results on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from labmart.imports.loading import import_lines
from labmart.ingest.analyses import ingest
from labmart.ingest.documents import read_uploads
from labmart.ingest.landing import landing_loader
from labmart.maintenance.deletions import erase
from labmart.maintenance.rescoring import fill_lab_status, rescore
from labmart.maintenance.retention import expire_rows, expire_raw_input
from labmart.models.biological_age import fit_biological_age
from labmart.models.profiles import cluster_patients
from labmart.models.red_flag_risk import fit_red_flag_risk
from labmart.monitoring.volumes import record_gauges
from labmart.plans.daily import run_daily_pipeline
from labmart.plans.setup import bootstrap, seed
from labmart.plans.uploads import process_uploads
from labmart.quality.store_rules import violations
from labmart.queries import QUERIES
from labmart.rules.editions import merge_catalog
from labmart.schemas import FEED_TABLES, LANDED_SUBMISSIONS
from labmart.session import build_session
from labmart.sources import (
    Database,
    Store,
    Tables,
    Transaction,
    open_source,
    open_tables,
    trial_store,
)
from labmart.sources.loading import load_tables
from labmart.streaming.alerts import live_red_flag_alerts
from labmart.streaming.metrics import live_ingest_totals, live_metric_values
from labmart.streaming.patients import live_patient_changes
from labmart.streaming.replay import run_available_now
from labmart.streaming.requests import (
    live_latency,
    live_request_counts,
    live_request_rates,
)
from labmart.streaming.submissions import live_deficiency_frequency, live_ingest
from labmart.warehouse.increments import merge_incremental_load
from labmart.warehouse.reconcile import reconcile
from labmart.warehouse.refresh import refresh
from labmart.warehouse.views import register_views

STREAMS = {
    "landing": landing_loader,
    "ingest": live_ingest,
    "patient-changes": live_patient_changes,
    "red-flag-alerts": live_red_flag_alerts,
    "deficiency-frequency": live_deficiency_frequency,
    "ingest-totals": live_ingest_totals,
    "request-counts": live_request_counts,
    "request-rates": live_request_rates,
    "latency": live_latency,
    "metric-values": live_metric_values,
}

# Jobs whose only input is the store. Each runs in its own transaction.
STORE_JOBS: dict[str, Callable[[Transaction], object]] = {
    "refresh": refresh,
    "reconcile": reconcile,
    "rescore": rescore,
    "lab-status": fill_lab_status,
    "biological-age": fit_biological_age,
    "red-flag-risk": fit_red_flag_risk,
    "patient-clusters": cluster_patients,
}

# CLI arguments come from each handler's signature. Parameters with a default become options.
ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query, as shown by 'list'",
    },
    "job": {"choices": STORE_JOBS},
    "stream": {"choices": STREAMS},
    "data": {"help": "a store, or a folder of <table>.parquet"},
    "store": {"help": "the store's root folder"},
    "source": {
        "help": "existing operational tables: a folder, or a database's jdbc: URL"
    },
    "url": {"help": "a database's jdbc: URL"},
    "schema": {"help": "the schema in that database"},
    "feeds": {"help": "a folder with the incoming tables as <table>.parquet"},
    "folder": {"help": "the folder in which files arrive"},
    "table": {"help": "a table of the store"},
    "statement": {"help": "a Spark SQL query"},
    "output": {
        "help": "write the result to this new Parquet folder instead of showing its start"
    },
    "prefix": {"help": "put this before the catalog namespaces 'oltp' and 'warehouse'"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the cut-off, like 2026-03-04T02:00:00Z",
    },
    "every": {
        "help": "keep running at this interval, like '10 seconds'; else stop when caught up"
    },
}


def list_queries() -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{_get_doc_summary(query)}")


def run_query(
    name: str, data: str, feeds: str | None = None, output: str | None = None
) -> None:
    """Run a named query. Any writes go to a trial store, leaving the source data unchanged."""
    if feeds:
        with trial_store(_get_session(), data).transaction() as tx:
            tx.adopt(Tables.in_folder(tx.spark, feeds, FEED_TABLES))
        data = tx.root
    _write_or_show(QUERIES[name](_get_session(), data), output)


def run_sql(data: str, statement: str, output: str | None = None) -> None:
    """Run a SQL query against the star schema tables and vw_deficiency_frequency."""
    spark = _get_session()
    register_views(open_tables(spark, data))
    _write_or_show(spark.sql(statement), output)


def init_store(store: str, source: str | None = None, prefix: str = "") -> None:
    """Load existing operational tables, if given, and register the store in the catalog."""
    target_store = _open_store(store)
    if source:
        load_tables(target_store, open_source(target_store.spark, source))
    target_store.serve(prefix)


def bootstrap_store(store: str, feeds: str, prefix: str = "") -> None:
    """Build a warehouse from scratch using rule_catalog and submissions."""
    bootstrap(
        _open_store(store),
        _read_input_table(feeds, "rule_catalog"),
        _read_input_table(feeds, "submissions"),
        prefix,
    )


def seed_store(store: str, feeds: str) -> None:
    """Load rule_catalog, default recommendations and submissions atomically."""
    seed(
        _open_store(store),
        _read_input_table(feeds, "rule_catalog"),
        _read_input_table(feeds, "submissions"),
    ).show()


def load_rules(store: str, feeds: str) -> None:
    """Insert the thresholds and red-flag rules from rule_catalog that are not yet in the store."""
    _open_store(store).run(
        lambda tx: merge_catalog(tx, _read_input_table(feeds, "rule_catalog"))
    )


def ingest_batch(store: str, feeds: str | None = None) -> None:
    """Ingest the given submissions, defaulting to those in the store's landing table."""
    _open_store(store).run(
        lambda tx: ingest(
            tx,
            (
                _read_input_table(feeds, "submissions")
                if feeds
                else tx.read(LANDED_SUBMISSIONS)
            ),
        )
    )


def ingest_documents(
    store: str, feeds: str | None = None, folder: str | None = None
) -> None:
    """Ingest report_documents, or the PDFs in <folder>/<pseudonym>/, and update the warehouse."""
    if bool(feeds) == bool(folder):
        raise SystemExit("Give either --feeds or --folder.")
    uploads_df = (
        _read_input_table(feeds, "report_documents")
        if feeds
        else read_uploads(_get_session(), folder)
    )
    process_uploads(_open_store(store), uploads_df, datetime.now(UTC))


def import_rows(store: str, feeds: str) -> None:
    """Load import_rows into the operational tables and quarantine rows that fail validation."""
    _open_store(store).run(
        lambda tx: import_lines(tx, _read_input_table(feeds, "import_rows"))
    )


def erase_requested(store: str, feeds: str) -> None:
    """Erase the patients and reports in change_requests from the operational and warehouse layers."""
    erase(_open_store(store), _read_input_table(feeds, "change_requests"))


def run_daily(store: str, feeds: str, now: datetime) -> None:
    """Run or resume the daily pipeline: ingestion, updates, deletes, retention and refresh."""
    run_daily_pipeline(
        _open_store(store),
        _read_input_table(feeds, "submissions"),
        _read_input_table(feeds, "change_requests"),
        now,
    )


def expire_raw(store: str, now: datetime, table: str | None = None) -> None:
    """Delete rows past the one-day retention period from all raw input tables, or the given table."""
    _open_store(store).run(
        lambda tx: expire_rows(tx, now, table) if table else expire_raw_input(tx, now)
    )


def run_job(job: str, store: str) -> None:
    """Refresh or reconcile the warehouse, update statuses, or fit a model."""
    _open_store(store).run(STORE_JOBS[job])


def merge(store: str, feeds: str) -> None:
    """Incrementally merge new analysis_reports and biomarker_results into the star schema."""
    increment_dfs = _read_input_table(feeds, "analysis_reports"), _read_input_table(
        feeds, "biomarker_results"
    )
    _open_store(store).run(lambda tx: merge_incremental_load(tx, *increment_dfs))


def scrape(store: str) -> None:
    """Append a sample of the store's gauges to its gauge_samples table."""
    _open_store(store).run(lambda tx: record_gauges(tx, datetime.now(UTC)))


def list_violations(data: str, output: str | None = None) -> None:
    """List every row in the operational tables that violates a constraint."""
    _write_or_show(violations(open_tables(_get_session(), data)), output)


def run_stream(stream: str, store: str, folder: str, every: str | None = None) -> None:
    """Run a streaming job on files arriving in a folder, resuming from its last checkpoint."""
    writer = STREAMS[stream](_open_store(store), folder)
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        run_available_now(writer)


def show_table(data: str, table: str, output: str | None = None) -> None:
    """Show any table, including quarantine tables and job outputs."""
    _write_or_show(_read_input_table(data, table), output)


def export_table(data: str, table: str, url: str, schema: str = "warehouse") -> None:
    """Append a table's rows to the table of the same name in a relational database."""
    Database(_get_session(), url, schema).append(table, _read_input_table(data, table))


def compact(store: str, table: str) -> None:
    """Compact a table's small appended files into fewer, larger files."""
    _open_store(store).run(lambda tx: tx.compact(table))


def list_superseded(store: str) -> None:
    """List the folders the store no longer references, so storage cleanup can remove them."""
    for folder in _open_store(store).superseded():
        print(folder)


COMMANDS = {
    "list": list_queries,
    "query": run_query,
    "sql": run_sql,
    "show": show_table,
    "violations": list_violations,
    "export": export_table,
    "init": init_store,
    "bootstrap": bootstrap_store,
    "seed": seed_store,
    "load-rules": load_rules,
    "ingest": ingest_batch,
    "ingest-documents": ingest_documents,
    "import": import_rows,
    "erase": erase_requested,
    "daily": run_daily,
    "expire": expire_raw,
    "run": run_job,
    "merge": merge,
    "scrape": scrape,
    "stream": run_stream,
    "compact": compact,
    "superseded": list_superseded,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="labmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        for param_name, param in inspect.signature(handler).parameters.items():
            if param.default is param.empty:
                subparser.add_argument(param_name, **ARGUMENTS[param_name])
            else:
                option_kwargs = {"default": param.default, **ARGUMENTS[param_name]}
                subparser.add_argument(f"--{param_name}", **option_kwargs)
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("labmart").setLevel(logging.INFO)
    COMMANDS[args.pop("command")](**args)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_store(root: str) -> Store:
    return Store(_get_session(), root)


def _read_input_table(location: str, table: str) -> DataFrame:
    return open_tables(_get_session(), location).read(table)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(50, truncate=60)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
