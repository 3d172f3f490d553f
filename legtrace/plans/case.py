"""A case: the raw tables of one investigation and every table derived from them.

``Case`` builds each stage lazily and stores those that carry ids or sums (legs,
numbered legs, entries, scored pairs, facts, final transactions) as
Parquet under the session's checkpoint folder, exactly once per process and
input version. Later reports read the stored copies, so row and entry ids are
stable across every table of the case and nothing upstream is recomputed.

``open_case`` returns the same ``Case`` for the same inputs as long as their
files are unchanged; any change to an input file opens a fresh one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from legtrace.operators import base as base_ops
from legtrace.operators import crosschain, entries, final, flow_graph, legacy, matching, taint
from legtrace.plans.incremental import refresh_legs, with_units
from legtrace.plans.storage import StageStore
from legtrace.sources import manifest as manifest_ops
from legtrace.sources import stablecoins
from legtrace.schemas import LEG_COLUMNS, LEG_SCHEMA
from legtrace.sources import tables as T
from legtrace.sources.units import UNIT, read_units


class Case:
    """The raw tables under ``root`` and all derived stages."""

    def __init__(
        self, spark: SparkSession, root: str, store: StageStore | None = None, legs: DataFrame | None = None,
        home: str | None = None, inputs: dict[str, DataFrame] | None = None,
    ):
        """``inputs`` are raw tables to use instead of those under ``root``; ``home`` is the case's own folder (see ``case_home``)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = store or StageStore(spark, compression="zstd")  # hashes and addresses take half the space
        self.inputs = inputs or {}
        if home is not None:
            self.__dict__["home"] = home
        if legs is not None:
            self.__dict__["legs"] = legs

    @classmethod
    def from_legs(cls, spark: SparkSession, legs: DataFrame, symbols: list[str]) -> "Case":
        """A case built from an already normalized legs table and a stablecoin list."""
        case = cls(spark, "", legs=legs.select(*LEG_COLUMNS))
        case.__dict__["symbols"] = list(symbols)
        return case

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        return self.store.write(df, name)

    # ---- raw inputs -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        """A raw table; export tables are spread over the cores when they arrive in few partitions."""
        df = self.inputs[name] if name in self.inputs else T.read_table(self.spark, self.root, name)
        return T.spread(df) if name in T.EXPORT_TABLES else df

    @cached_property
    def manifest(self) -> DataFrame:
        """Every manifest entry, resolved and checked; stored, since every normalizer reads it."""
        return self._write(manifest_ops.check_manifest(self.raw(T.EVIDENCE_FILES)), "manifest")

    @cached_property
    def ok_manifest(self) -> DataFrame:
        """Entries that may be normalized."""
        return manifest_ops.ok_entries(self.manifest)

    @cached_property
    def manifest_is_small(self) -> bool:
        """Whether the stored manifest fits the broadcast bound (checked once per case)."""
        from legtrace.operators.common import BROADCAST_ROW_LIMIT

        return self.manifest.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT

    @cached_property
    def stablecoin_frame(self) -> DataFrame:
        return stablecoins.stablecoin_set(self.raw(T.STABLECOIN_LINES))

    @cached_property
    def symbols(self) -> list[str]:
        return stablecoins.collect_symbols(self.stablecoin_frame)

    # ---- stored stages ----------------------------------------------------
    @cached_property
    def home(self) -> str:
        """The case's own folder: its legs table, and a folder for each build, report refresh and export."""
        return case_home(self.spark, self.root)

    @cached_property
    def legs(self) -> DataFrame:
        """Normalized legs of every ok manifest entry: the case's legs table, brought up to date."""
        return refresh_legs(
            self.spark, legs_table_path(self.home),
            self.raw(T.ACCOUNT_EXPORT), self.raw(T.UTXO_EXPORT), self.raw(T.MIXED_EXPORT), self.ok_manifest, self.symbols,
            known_small=self.manifest_is_small,
        )

    @cached_property
    def loaded(self) -> DataFrame:
        """The legs with the unit of the manifest entry that brought them in."""
        self.legs
        schema = StructType([*LEG_SCHEMA.fields, StructField(UNIT, StringType())])
        return read_units(self.spark, legs_table_path(self.home), schema, with_units(self.ok_manifest, self.symbols))

    @cached_property
    def numbered(self) -> DataFrame:
        """Every leg with its row id and all that follows from the leg alone, stored."""
        return base_ops.number_legs(self.legs, self.symbols, self._write)

    @cached_property
    def base(self) -> DataFrame:
        return base_ops.transfer_base(self.numbered)

    @cached_property
    def flow_edges(self) -> DataFrame:
        """The flow graph, stored for all reports that follow funds."""
        return self._write(flow_graph.leg_flow_graph(self.numbered), "flow_edges")

    @cached_property
    def seeds(self) -> DataFrame:
        """The theft addresses, stored."""
        return self._write(taint.taint_seeds(self.numbered), "theft_addresses")

    @cached_property
    def entries(self) -> DataFrame:
        return entries.number_entries(self.numbered, self._write)

    @cached_property
    def candidates(self) -> DataFrame:
        legs = base_ops.transfer_base(matching.with_side_texts(self.numbered))
        return matching.label_candidates(self.entries, legs, self._write)

    @cached_property
    def resolution(self) -> DataFrame:
        return matching.label_resolution(self.entries, self.candidates)

    @cached_property
    def assignments(self) -> DataFrame:
        return matching.label_assignments(self.candidates)

    @cached_property
    def owner_summary(self) -> DataFrame:
        return matching.label_owner_summary(self.resolution)

    @cached_property
    def leg_facts(self) -> DataFrame:
        return self._write(final.leg_facts(self.assignments, self.resolution), "leg_facts")

    @cached_property
    def tx_facts(self) -> DataFrame:
        return self._write(final.tx_facts(self.assignments, self.resolution), "tx_facts")

    @cached_property
    def thefts(self) -> DataFrame:
        return final.theft_numbering(self.tx_facts, self._write)

    @cached_property
    def transactions(self) -> DataFrame:
        """The final case table with report helper columns, stored."""
        return self._write(self.report_rows, "transactions")

    @property
    def report_rows(self) -> DataFrame:
        """The rows of ``transactions`` for a report.

        They are read back if the table is stored. Else they are put together from the
        stored legs and facts, so a report moves only the columns that it uses.
        """
        if "transactions" in self.__dict__:
            return self.transactions
        return final.transactions(self.base, self.leg_facts, self.tx_facts, self.thefts)

    @cached_property
    def conflicts(self) -> DataFrame:
        return self._write(crosschain.conflicts(self.report_rows), "cross_chain_conflicts")

    @cached_property
    def cc_tx_legs(self) -> DataFrame:
        return self._write(crosschain.cross_chain_tx_legs(self.report_rows, self.conflicts), "cross_chain_tx_legs")

    @cached_property
    def pairs(self) -> DataFrame:
        return self._write(crosschain.cross_chain_pairs(self.cc_tx_legs), "cross_chain_pairs")

    @cached_property
    def issues(self) -> DataFrame:
        """Legs that need review, stored: readers look first whether there are any."""
        return self._write(crosschain.issue_rows(self.report_rows, self.conflicts, self.pairs), "issue_rows")

    @cached_property
    def legacy_stolen(self) -> DataFrame:
        return legacy.legacy_leg_stolen(self.legs, self.symbols)

    def remember(self, name: str, build):
        """A derived table built once per case with ``build()`` and kept for later calls."""
        cache = self.__dict__.setdefault("_remembered", {})
        if name not in cache:
            cache[name] = build()
        return cache[name]

    def published_transactions(self) -> DataFrame:
        """The final table with exactly its published columns."""
        return self.report_rows.select(*final.TRANSACTION_COLUMNS)


def case_home(spark: SparkSession, root: str) -> str:
    """Stable folder of a case under the session's checkpoint folder, keyed by the case path."""
    import hashlib
    import posixpath

    from legtrace.plans.storage import checkpoint_root

    key = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return posixpath.join(checkpoint_root(spark), "legtrace-cases", key)


def legs_table_path(home: str) -> str:
    """Where a case keeps its normalized legs table."""
    import posixpath

    return posixpath.join(home, "legs")


_OPEN: dict[tuple, Case] = {}


def open_case(spark: SparkSession, root: str) -> Case:
    """The ``Case`` of ``root`` for this session, reused while its input files are unchanged."""
    paths = [T.table_path(root, n) for n in T.CASE_TABLES]
    key = (spark.sparkContext.applicationId, root.rstrip("/"), T.input_fingerprint(spark, paths))
    case = _OPEN.get(key)
    if case is None:
        case = Case(spark, root)
        _OPEN[key] = case
    return case
