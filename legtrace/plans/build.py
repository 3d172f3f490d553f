"""Whole-case plans: build every table, count them, write report sources, export for review."""

from __future__ import annotations

import csv
import io
import json
import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.operators import crosschain, matching, reports
from legtrace.operators.base import TRANSFER_BASE_COLUMNS
from legtrace.operators.common import union_all
from legtrace.operators.entries import ENTRY_COLUMNS
from legtrace.plans.case import Case, legs_table_path
from legtrace.plans.incremental import with_units
from legtrace.plans.published import current, publish
from legtrace.sources.tables import URL_OBSERVATIONS, input_fingerprint, table_path
from legtrace.sources.units import UNIT, finished_units


class LegsTableMissing(RuntimeError):
    """The case has no normalized legs table yet."""


def _count(df: DataFrame, name: str) -> DataFrame:
    if "__placeholder_row" in df.columns:
        df = df.filter(~F.col("__placeholder_row"))
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")


def case_datasets(case: Case) -> dict[str, DataFrame]:
    """The fifteen case tables the case site and its debug page count."""
    tx = case.report_rows
    return {
        "transactions": tx,
        "normalized_transactions": case.legs,
        "transfer_base": case.base,
        "issue_rows": case.issues,
        "cross_chain_pairs": case.pairs,
        "cross_chain_conflicts": case.conflicts,
        "cross_chain_tx_legs": case.cc_tx_legs,
        "tx_label_entries": case.entries,
        "tx_label_entry_resolution": case.resolution,
        "tx_label_entry_assignments": case.assignments,
        "tx_label_owner_summary": case.owner_summary,
        "deposit_transactions": reports.deposit_legs(tx),
        "deposit_exposure_by_service": reports.deposit_exposure_by_service(tx),
        "dormant_asset_locations": reports.dormant_locations(tx),
        "theft_transactions": reports.theft_transactions(tx),
    }


def dataset_row_counts(case: Case) -> DataFrame:
    """One row per case table with its row count, as one Spark job over all of them."""
    return union_all([_count(df, name) for name, df in case_datasets(case).items()])


def built_tables(case: Case) -> dict[str, DataFrame]:
    """The derived case tables with their published columns."""
    case.transactions  # stored once, as most other tables and reports are made from it
    return {
        "transfer_base": case.base.select(*TRANSFER_BASE_COLUMNS),
        "label_entries": case.entries.select(*ENTRY_COLUMNS),
        "label_candidates": matching.candidate_table(case.candidates),
        "label_resolution": case.resolution,
        "label_assignments": matching.assignment_table(case.assignments),
        "label_owner_summary": case.owner_summary,
        "transactions": case.published_transactions(),
        "cross_chain_conflicts": crosschain.conflicts_report(case.conflicts),
        "cross_chain_tx_legs": case.cc_tx_legs,
        "cross_chain_pairs": case.pairs,
        "issue_rows": crosschain.issue_report(case.issues),
    }


def require_legs_table(case: Case) -> None:
    """Fail clearly when normalization has not written the case's legs table."""
    path = legs_table_path(case.home)
    if finished_units(case.spark, path).isEmpty():
        raise LegsTableMissing(f"no normalized legs table at {path}; normalize the exports first")


def run_folder(home: str, kind: str) -> str:
    """A fresh folder for one run's tables, named by its time."""
    return posixpath.join(home, kind, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")


def _write_and_count(df: DataFrame, path: str, exclude_placeholder: bool) -> int:
    df.write.mode("error").option("compression", "zstd").parquet(path)
    written = df.sparkSession.read.parquet(path)
    if exclude_placeholder and "__placeholder_row" in written.columns:
        written = written.filter(~F.col("__placeholder_row"))
    return written.count()


def build_case_tables(case: Case, folder: str) -> DataFrame:
    """Build every derived table from the stored legs, each as Parquet under ``folder``; one row per table with its count.

    The report tables follow in the same folder. Those that are derived tables
    themselves are there already, and the legs stay in the legs table.
    """
    require_legs_table(case)
    inputs = case_inputs(case)
    rows = {}
    for name, df in built_tables(case).items():
        rows[name] = _write_and_count(df, posixpath.join(folder, name), True)
    write_reports(case, folder, {"normalized_transactions", *rows})
    publish(case.spark, case.home, "builds", folder, inputs, rows)
    return _counts(case.spark, rows)


def _counts(spark: SparkSession, rows: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(rows.items()), "dataset string, row_count long")


def case_inputs(case: Case) -> str:
    """What the case tables are made from: the units of its legs, which name file contents, registrations and stablecoins, and the URL list."""
    units = with_units(case.ok_manifest, case.symbols).agg(F.count("*"), F.sum(F.xxhash64(UNIT).cast("decimal(38,0)"))).first()
    return f"{units[0]}:{units[1]}:{input_fingerprint(case.spark, [table_path(case.root, URL_OBSERVATIONS)])}"


def refresh_case(case: Case) -> DataFrame:
    """Bring the whole case up to date: legs, case tables and reports; one row per case table with its count.

    Legs of unchanged files stay as they are. If neither files nor registrations nor
    stablecoins changed since the last published build, that build stays current.
    Otherwise every table is made anew beside it and published with all others at
    once, so a run stopped anywhere changes nothing and the next one starts over.
    """
    case.legs  # adds the legs of new and changed files to the legs table
    last = current(case.spark, case.home, "builds")
    if last is not None and last.inputs == case_inputs(case):
        return _counts(case.spark, last.row_counts)
    return build_case_tables(case, run_folder(case.home, "builds"))


def report_tables(case: Case) -> dict[str, DataFrame]:
    """The tables the case site reads, with typed placeholder rows where they have them."""
    from legtrace.sources import tables as T
    from legtrace.sources.urls import url_indicators

    tx = case.transactions  # stored once for all reports
    pairs = case.pairs
    return {
        "transactions": case.published_transactions(),
        "normalized_transactions": case.legs,
        "transfer_base": case.base.select(*TRANSFER_BASE_COLUMNS),
        "label_entries": case.entries.select(*ENTRY_COLUMNS),
        "label_assignments": matching.assignment_table(case.assignments),
        "label_resolution": case.resolution,
        "label_owner_summary": case.owner_summary,
        "cross_chain_pairs": pairs,
        "cross_chain_tx_legs": case.cc_tx_legs,
        "cross_chain_conflicts": crosschain.conflicts_report(case.conflicts),
        "issue_rows": crosschain.issue_report(case.issues),
        "deposit_transactions": reports.deposit_transactions(tx),
        "deposit_exposure_by_service": reports.deposit_exposure_by_service(tx),
        "dormant_asset_locations": reports.dormant_asset_locations(tx),
        "theft_transactions": reports.theft_transactions(tx),
        "cross_chain_summary": crosschain.cross_chain_summary(pairs),
        "cross_chain_outliers": crosschain.cross_chain_outliers(pairs),
        "url_indicators": url_indicators(case.raw(T.URL_OBSERVATIONS)),
    }


def write_reports(case: Case, folder: str, stored: set[str] = frozenset()) -> dict[str, int]:
    """Write each report table but those in ``stored`` as its own Parquet dataset under ``folder``; count rows."""
    return {name: _write_and_count(df, posixpath.join(folder, name), False) for name, df in report_tables(case).items() if name not in stored}


def report_sources_refresh(case: Case, folder: str) -> DataFrame:
    """Write all report tables under ``folder`` and publish them in place of the last ones; one row per table with its count."""
    rows = write_reports(case, folder)
    publish(case.spark, case.home, "site", folder, case_inputs(case), rows)
    return _counts(case.spark, rows)


def _text_file(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _columns_csv(df: DataFrame) -> str:
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(["ordinal_position", "column_name", "data_type", "is_nullable"])
    for i, f in enumerate(df.schema.fields, start=1):
        w.writerow([i, f.name, f.dataType.simpleString(), "YES" if f.nullable else "NO"])
    return buf.getvalue()


def review_export(case: Case, out_dir: str, mode: str = "all") -> DataFrame:
    """Export case tables as CSV for manual review; returns the manifest of exported datasets.

    Each dataset becomes one CSV dataset with a header row (written in parallel
    as gzip-compressed part files of one folder), plus a column file listing position, type and
    nullability. ``mode`` selects 'all', 'tables' (the stored legs table) or
    'views' (the derived tables). A dataset whose export fails is left out of
    the manifest and counted in the export summary.
    """
    if mode not in ("all", "tables", "views"):
        raise ValueError("mode must be 'all', 'tables' or 'views'")
    datasets: list[tuple[str, str, DataFrame]] = []
    if mode in ("all", "tables"):
        datasets.append(("normalized_legs", "table", case.legs))
    if mode in ("all", "views"):
        datasets += [(n, "view", df) for n, df in built_tables(case).items()]
    spark = case.spark
    rows, failed = [], []
    for name, kind, df in datasets:
        data_path = posixpath.join(out_dir, f"{kind}s", name)
        columns_path = posixpath.join(out_dir, "meta", f"{name}__columns.csv")
        try:
            df.write.mode("error").options(header=True, escape='"', compression="gzip").csv(data_path)
            _text_file(spark, columns_path, _columns_csv(df))
            n = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(data_path).count()
        except Exception as exc:
            failed.append({"dataset": name, "error": str(exc)})
            continue
        rows.append((name, kind, n, data_path, columns_path))
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(["dataset", "kind", "row_count", "data_csv", "columns_csv"])
    w.writerows(rows)
    _text_file(spark, posixpath.join(out_dir, "meta", "export_manifest.csv"), buf.getvalue())
    summary = {"mode": mode, "exported": len(rows), "failed": len(failed), "failures": failed}
    _text_file(spark, posixpath.join(out_dir, "meta", "export_summary.json"), json.dumps(summary, indent=2))
    return spark.createDataFrame([(n, k, c) for n, k, c, _, _ in rows], "dataset string, kind string, row_count long")
