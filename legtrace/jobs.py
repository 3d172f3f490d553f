"""Entry points: one function per case table or report, taking (spark, case folder).

Each function opens the case (reusing stored stages while the inputs are
unchanged) and returns a DataFrame with the table's published columns. Nothing
is collected; callers decide whether to show, write or count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.operators import base as base_ops
from legtrace.operators import addresses, crosschain, entries, final, funds_trace, legacy, matching, normalize, quality, reconciliation, reports, taint
from legtrace.plans.case import open_case
from legtrace.plans.incremental import with_units
from legtrace.sources import manifest as manifest_ops
from legtrace.sources import stablecoins
from legtrace.sources import tables as T
from legtrace.schemas import LEG_COLUMNS

# ---- manifest, stablecoins, normalization ---------------------------------


def evidence_manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest entry with its resolved vendor, type, model, chain, file and status."""
    return open_case(spark, root).manifest


def stablecoin_set(spark: SparkSession, root: str) -> DataFrame:
    """The distinct stablecoin symbols; fails when the list yields none."""
    case = open_case(spark, root)
    case.symbols  # validates the list is non-empty
    return case.stablecoin_frame


def normalize_account_export(spark: SparkSession, root: str) -> DataFrame:
    """Legs of vendor "qlue" account-layout exports."""
    case = open_case(spark, root)
    return normalize.normalize_account_rows(
        case.raw(T.ACCOUNT_EXPORT), case.ok_manifest, case.symbols, known_small=case.manifest_is_small
    ).select(*LEG_COLUMNS)


def normalize_utxo_export(spark: SparkSession, root: str) -> DataFrame:
    """Legs of vendor "qlue" UTXO-layout exports."""
    case = open_case(spark, root)
    return normalize.normalize_utxo_rows(
        case.raw(T.UTXO_EXPORT), case.ok_manifest, case.symbols, known_small=case.manifest_is_small
    ).select(*LEG_COLUMNS)


def mixed_address_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One attribution per (file, address key) of vendor "trm" files."""
    case = open_case(spark, root)
    files = case.ok_manifest.filter(F.col("export_type") == "trm").select("source_file").distinct()
    return normalize.mixed_address_lookup(case.raw(T.MIXED_EXPORT), files)


def normalize_mixed_account_export(spark: SparkSession, root: str) -> DataFrame:
    """Legs of vendor "trm" account-model exports."""
    case = open_case(spark, root)
    return normalize.normalize_mixed_account_rows(case.raw(T.MIXED_EXPORT), case.ok_manifest, known_small=case.manifest_is_small)


def normalize_mixed_utxo_export(spark: SparkSession, root: str) -> DataFrame:
    """Legs of vendor "trm" UTXO-model exports."""
    case = open_case(spark, root)
    return normalize.normalize_mixed_utxo_rows(case.raw(T.MIXED_EXPORT), case.ok_manifest, known_small=case.manifest_is_small)


def normalize_exports(spark: SparkSession, root: str) -> DataFrame:
    """The stored legs table of every ok manifest entry."""
    return open_case(spark, root).legs


def export_time_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor "qlue" file: blank, parsed and unparsable times and the parsed range."""
    case = open_case(spark, root)
    return normalize.export_time_quality(case.raw(T.ACCOUNT_EXPORT), case.raw(T.UTXO_EXPORT))


def legacy_chain_from_file_name(spark: SparkSession, root: str) -> DataFrame:
    """The chain the older load path guessed from each file name."""
    case = open_case(spark, root)
    return normalize.chain_from_file_name(case.raw(T.ACCOUNT_EXPORT), case.raw(T.UTXO_EXPORT))


# ---- base -----------------------------------------------------------------


def leg_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Numbering keys and the stable global number of every leg."""
    return base_ops.leg_numbering(open_case(spark, root).numbered)


def label_text_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct label text with its cleaned form."""
    return base_ops.label_text_cleaning(open_case(spark, root).legs)


def address_label_parse(spark: SparkSession, root: str) -> DataFrame:
    """Distinct address labels (with leg asset) and their parse."""
    return base_ops.address_label_parse(open_case(spark, root).legs)


def tx_leg_counts(spark: SparkSession, root: str) -> DataFrame:
    """Legs, input legs and output legs per transaction hash."""
    return base_ops.tx_leg_counts(open_case(spark, root).legs)


def leg_field_status_profile(spark: SparkSession, root: str) -> DataFrame:
    """Legs by format and field status."""
    case = open_case(spark, root)
    return base_ops.leg_field_status_profile(case.legs, case.symbols)


def transfer_base(spark: SparkSession, root: str) -> DataFrame:
    """The stored transfer base with its published columns."""
    return open_case(spark, root).base.select(*base_ops.TRANSFER_BASE_COLUMNS)


# ---- entries and matching -------------------------------------------------


def utxo_label_entries(spark: SparkSession, root: str) -> DataFrame:
    """UTXO transaction labels split into entries."""
    return entries.utxo_label_entries(open_case(spark, root).entries)


def label_entry_parse(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entries with their parse."""
    return entries.label_entry_parse(open_case(spark, root).numbered)


def label_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every label entry with its global id, owner and parse."""
    return entries.label_entries(open_case(spark, root).entries)


def label_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Scored (entry, leg) candidates with their assignment status."""
    return matching.candidate_table(open_case(spark, root).candidates)


def label_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per entry resolution counts and status."""
    return open_case(spark, root).resolution


def label_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Assigned (entry, leg) pairs with capacity and allocation."""
    return matching.assignment_table(open_case(spark, root).assignments)


def label_owner_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per label owner entry counts by resolution."""
    return open_case(spark, root).owner_summary


# ---- final table ----------------------------------------------------------


def primary_entry_per_leg(spark: SparkSession, root: str) -> DataFrame:
    """The best assigned entry of each leg."""
    return final.primary_entry_per_leg(open_case(spark, root).leg_facts)


def stolen_value_per_leg(spark: SparkSession, root: str) -> DataFrame:
    """Stolen native and USD amounts per leg."""
    return final.stolen_value_per_leg(open_case(spark, root).report_rows)


def theft_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Theft transactions numbered by first theft time."""
    return open_case(spark, root).thefts


def leg_label_status(spark: SparkSession, root: str) -> DataFrame:
    """Label and assignment status per leg."""
    return final.leg_label_status(open_case(spark, root).report_rows)


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """The final case table, one row per leg."""
    case = open_case(spark, root)
    case.transactions  # stores the table, from which later reports read
    return case.published_transactions()


# ---- cross-chain ----------------------------------------------------------


def cross_chain_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with conflicting cross-chain tags (placeholder row when none)."""
    return crosschain.conflicts_report(open_case(spark, root).conflicts)


def cross_chain_tx_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's side of each cross-chain id."""
    return open_case(spark, root).cc_tx_legs


def cross_chain_pairs(spark: SparkSession, root: str) -> DataFrame:
    """IN/OUT pairing and timing per cross-chain id."""
    return open_case(spark, root).pairs


def cross_chain_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Cross-chain ids not cleanly paired or badly timed (placeholder row when none)."""
    return crosschain.cross_chain_outliers(open_case(spark, root).pairs)


def cross_chain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Overview of every cross-chain id."""
    return crosschain.cross_chain_summary(open_case(spark, root).pairs)


def cross_chain_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Cross-chain pairs that need attention."""
    return crosschain.cross_chain_warnings(open_case(spark, root).pairs)


def issue_rows(spark: SparkSession, root: str, chain_filter: str = "all") -> DataFrame:
    """Legs of one chain, or of all, that need review with their flags (placeholder row when none)."""
    return crosschain.issue_report(reports.select_chain(open_case(spark, root).issues, chain_filter))


# ---- reports --------------------------------------------------------------


def deposit_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Legs sent to deposit addresses."""
    return reports.deposit_transactions(open_case(spark, root).report_rows)


def deposit_exposure_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Deposit exposure per chain, service and asset."""
    return reports.deposit_exposure_by_service(open_case(spark, root).report_rows)


def approx_distinct_tx_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct deposit transactions per chain and service."""
    return reports.approx_distinct_tx_by_service(open_case(spark, root).report_rows)


def dormant_asset_locations(spark: SparkSession, root: str) -> DataFrame:
    """Address sides recording dormant holdings (placeholder row when none)."""
    return reports.dormant_asset_locations(open_case(spark, root).report_rows)


def theft_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Theft legs and legs touching theft addresses."""
    return reports.theft_transactions(open_case(spark, root).report_rows)


def victim_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Legs touching victim addresses."""
    case = open_case(spark, root)
    return reports.victim_transactions(case.legs, case.symbols)


def chain_picker(spark: SparkSession, root: str) -> DataFrame:
    """Chain choices for report filters."""
    return reports.chain_picker(open_case(spark, root).legs)


def legs_by_chain(spark: SparkSession, root: str, chain_filter: str = "all") -> DataFrame:
    """Legs of one chain or of all chains."""
    return reports.legs_by_chain(open_case(spark, root).report_rows, chain_filter)


def qa_summary(spark: SparkSession, root: str, chain_filter: str = "all") -> DataFrame:
    """One-row case summary."""
    return reports.qa_summary(open_case(spark, root).report_rows, chain_filter)


def owner_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Label coverage per owner."""
    case = open_case(spark, root)
    resolution = matching.label_resolution(case.entries, case.candidates, ("chain", "_owner_direction"))
    return reports.owner_coverage(resolution, case.numbered)


def resolution_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Entries without one clear assignment."""
    return reports.resolution_exceptions(open_case(spark, root).resolution)


# ---- legacy ---------------------------------------------------------------


def legacy_leg_stolen(spark: SparkSession, root: str) -> DataFrame:
    """Legacy theft id and stolen amounts per leg."""
    return open_case(spark, root).legacy_stolen


def legacy_parsed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Legacy label parse per leg."""
    return legacy.legacy_parsed_labels(open_case(spark, root).legacy_stolen)


def exposure_by_service_asset(spark: SparkSession, root: str) -> DataFrame:
    """Legacy exposure per deposit service and asset."""
    return legacy.exposure_by_service_asset(legacy.legacy_parsed_labels(open_case(spark, root).legacy_stolen))


def deposit_address_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Legacy exposure from 'Deposit Address (Service)' labels."""
    return legacy.deposit_address_exposure(open_case(spark, root).legacy_stolen)


def daily_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per chain, day and asset flows with legacy stolen USD."""
    return legacy.daily_flows(open_case(spark, root).legacy_stolen)


# ---- quality checks -------------------------------------------------------


def _tx(spark, root):
    return open_case(spark, root).report_rows


def qa_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_row_counts(_tx(spark, root))


def qa_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_null_profile(_tx(spark, root))


def qa_multi_leg_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_multi_leg_summary(_tx(spark, root))


def qa_timestamp_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_timestamp_quality(_tx(spark, root))


def qa_failed_service_extraction(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_failed_service_extraction(_tx(spark, root))


def qa_totals_by_asset(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_totals_by_asset(_tx(spark, root))


def qa_known_hash_validation(spark: SparkSession, root: str) -> DataFrame:
    case = open_case(spark, root)
    return quality.qa_known_hash_validation(case.report_rows, case.raw(T.REPORTED_HASHES))


def qa_service_da_dropdown(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_service_da_dropdown(_tx(spark, root))


def qa_raw_vs_parsed_deposit_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_raw_vs_parsed_deposit_counts(_tx(spark, root))


def qa_theft_id_validation(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_theft_id_validation(_tx(spark, root))


def qa_theft_id_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_theft_id_summary(_tx(spark, root))


def qa_distinct_label_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_distinct_label_values(_tx(spark, root))


def qa_service_da_preview(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_service_da_preview(_tx(spark, root))


def qa_cross_chain_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_cross_chain_rows(_tx(spark, root))


def qa_cross_chain_address_labels(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_cross_chain_address_labels(_tx(spark, root))


def qa_cross_chain_label_groups(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_cross_chain_label_groups(_tx(spark, root))


def qa_deposit_label_groups(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_deposit_label_groups(_tx(spark, root))


def qa_cross_chain_hash_groups(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_cross_chain_hash_groups(_tx(spark, root))


def qa_victim_type_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_victim_type_rows(_tx(spark, root))


def qa_theft_address_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_theft_address_rows(_tx(spark, root))


def qa_dormant_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_dormant_rows(_tx(spark, root))


def qa_parenthetical_labels(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_parenthetical_labels(_tx(spark, root))


def qa_partial_stolen_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_partial_stolen_rows(_tx(spark, root))


def qa_bare_number_labels(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_bare_number_labels(_tx(spark, root))


def qa_stolen_overflow(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_stolen_overflow(_tx(spark, root))


def qa_utxo_entry_allocations(spark: SparkSession, root: str) -> DataFrame:
    case = open_case(spark, root)
    return quality.qa_utxo_entry_allocations(case.entries, case.resolution, case.assignments)


def qa_utxo_leg_resolution(spark: SparkSession, root: str) -> DataFrame:
    return quality.qa_utxo_leg_resolution(_tx(spark, root))


# ---- investigation extras -------------------------------------------------


def url_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Observed URLs as indicators with refanged URL and host domain (placeholder row when none)."""
    from legtrace.sources.urls import url_indicators as build

    return build(T.read_table(spark, root, T.URL_OBSERVATIONS))


def leg_flow_graph(spark: SparkSession, root: str) -> DataFrame:
    """Address-to-address flow edges of each chain with amounts, USD and time range."""
    return open_case(spark, root).flow_edges


def taint_hop_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Addresses reachable from theft addresses, with fewest hops and seed count."""
    case = open_case(spark, root)
    return case.remember("taint", lambda: taint.taint_hop_reachability(case.flow_edges, case.seeds, case._write))


def address_taint_share(spark: SparkSession, root: str) -> DataFrame:
    """Per address, the share of its incoming USD that stems from theft addresses."""
    case = open_case(spark, root)
    return case.remember("share", lambda: taint.address_taint_share(case.flow_edges, case.seeds, case._write))


def theft_funds_trace(spark: SparkSession, root: str) -> DataFrame:
    """Per theft, every leg its funds may have reached and after how many hops."""
    case = open_case(spark, root)
    return case.remember("trace", lambda: funds_trace.theft_funds_trace(case.numbered, case.thefts, case._write))


def utxo_wallet_clusters(spark: SparkSession, root: str) -> DataFrame:
    """UTXO addresses grouped into wallets by common spending."""
    case = open_case(spark, root)
    return case.remember("wallets", lambda: addresses.utxo_wallet_clusters(case.numbered, case.store))


def address_book(spark: SparkSession, root: str) -> DataFrame:
    """One record per address with its activity and attribution."""
    return addresses.address_book(open_case(spark, root).numbered)


def export_ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each export file's rows reconciled with the legs it gave."""
    case = open_case(spark, root)
    entries = with_units(case.manifest, case.symbols)
    return reconciliation.export_ingest_reconciliation(case.raw(T.ACCOUNT_EXPORT), case.raw(T.UTXO_EXPORT), case.raw(T.MIXED_EXPORT), entries, case.loaded)


def double_counted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that several loads brought in, with the USD counted too often."""
    case = open_case(spark, root)
    return reconciliation.double_counted_transactions(case.loaded, case.symbols)


def dataset_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the fifteen case tables, placeholder rows excluded."""
    from legtrace.plans.build import dataset_row_counts as counts

    return counts(open_case(spark, root))


# ---- whole-case plans -----------------------------------------------------


def build_case_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build and write every derived case table from the stored legs, then the report tables; counts."""
    from legtrace.plans import build

    case = open_case(spark, root)
    case.legs  # brings the legs table, from which the build starts, up to date
    return build.build_case_tables(case, build.run_folder(case.home, "builds"))


def report_sources_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the report tables the case site reads; counts including placeholder rows."""
    from legtrace.plans import build

    case = open_case(spark, root)
    return build.report_sources_refresh(case, build.run_folder(case.home, "site"))


def review_export(spark: SparkSession, root: str, mode: str = "all") -> DataFrame:
    """Export the legs table and derived tables as CSV for review; returns the export manifest."""
    from legtrace.plans import build

    case = open_case(spark, root)
    return build.review_export(case, build.run_folder(case.home, "review"), mode)


def incremental_leg_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the case's legs table up to date with the current manifest and exports."""
    from legtrace.plans.case import legs_table_path
    from legtrace.plans.incremental import refresh_legs

    case = open_case(spark, root)
    return refresh_legs(
        spark, legs_table_path(case.home), case.raw(T.ACCOUNT_EXPORT), case.raw(T.UTXO_EXPORT), case.raw(T.MIXED_EXPORT), case.ok_manifest, case.symbols
    )


def service_flow_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Deposits per chain, service, asset and day with gross and stolen sums."""
    return reports.service_flow_timeline(open_case(spark, root).report_rows)


def unpriced_stablecoin_legs(spark: SparkSession, root: str) -> DataFrame:
    """Stablecoin legs whose USD was taken from the native value, with the asset's price on other legs."""
    case = open_case(spark, root)
    exports = [case.raw(t) for t in T.EXPORT_TABLES]
    unfilled = normalize.normalize_exports(*exports, case.ok_manifest, [], known_small=case.manifest_is_small)
    return reports.unpriced_stablecoin_legs(unfilled, case.symbols)
