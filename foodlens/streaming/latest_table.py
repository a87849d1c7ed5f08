"""The latest analysis per country as a stored, merged table.

The table keeps, beside the published columns, the fields that decide which
analysis is the latest (``year``, ``fetched_at``, ``fetch_id``, ``pos``; the
end month is a published column).  Merging new records therefore never needs
the old records: the stored row and the best new candidate of each code are
compared by the same rule used for a full recomputation, so the merged table
equals the table recomputed over all records, and merging the same records
twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.operators.ranking import pick_greatest
from foodlens.plans.phases import TABLE_COLUMNS, flatten_analyses, latest_rank
from foodlens.sources import store

RANK_FIELDS = ["year", "fetched_at", "fetch_id", "pos"]
STORED_COLUMNS = [*TABLE_COLUMNS, *RANK_FIELDS]
STORED_SCHEMA = (
    "iso_code string, country_name string, phase_1 bigint, phase_2 bigint, "
    "phase_3 bigint, phase_4 bigint, phase_5 bigint, phase_3plus bigint, "
    "from_date date, to_date date, source string, year int, fetched_at timestamp, "
    "fetch_id bigint, pos int")


def latest_candidates(records: DataFrame, countries: DataFrame) -> DataFrame:
    """The best record per ``iso_code`` among ``records``, with its rank fields."""
    flat = flatten_analyses(records, countries)
    return best_of(flat)


def best_of(rows: DataFrame) -> DataFrame:
    """One row per ``iso_code`` of rows holding the stored columns."""
    return pick_greatest(rows, ["iso_code"], latest_rank(),
                         STORED_COLUMNS[1:]).select(*STORED_COLUMNS)


class LatestAnalysisTable:
    """A keyed table of the latest analysis per country, kept as versions."""

    schema = STORED_SCHEMA
    best = staticmethod(best_of)
    # Versions this object wrote that a replayed batch may still read.
    KEEP_OWN_VERSIONS = 2

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def stored(self, before_version: int | None = None) -> DataFrame:
        found = store.versions(self.spark, self.root)
        if before_version is not None:
            found = [v for v in found if v < before_version]
        if not found:
            return store.empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            store.version_path(self.root, found[-1]))

    def read(self) -> DataFrame:
        """The published columns of the newest version."""
        return self.stored().select(*TABLE_COLUMNS)

    def _next_version(self) -> int:
        found = store.versions(self.spark, self.root)
        return found[-1] + 1 if found else 0

    def rebuild(self, records: DataFrame, countries: DataFrame) -> int:
        """Replace the table's content by the latest analyses of ``records``."""
        version = self._next_version()
        store.write_version(latest_candidates(records, countries), self.root, version)
        return version

    def merge(self, records: DataFrame, countries: DataFrame) -> int:
        """Upsert the best new record per code: a stored row is replaced only
        by a record that ranks above it; new codes are inserted."""
        return self.merge_candidates(latest_candidates(records, countries))

    def merge_candidates(self, candidates: DataFrame) -> int:
        """Merge rows already reduced to one per code into the next version.

        Merging the same rows twice changes nothing, so a streaming batch may be
        replayed, also by a stream with a new checkpoint over an older table.
        """
        version = self._next_version()
        stored = self.stored()
        merged = self.best(stored.unionByName(candidates.select(*stored.columns)))
        store.write_version(merged, self.root, version)
        self._retire_own_versions(version)
        return version

    def _retire_own_versions(self, newest: int) -> None:
        """Delete versions written earlier by this object, keeping the newest
        few; versions from other runs are left alone."""
        if newest not in self._written:
            self._written.append(newest)
        self._written.sort()
        while len(self._written) > self.KEEP_OWN_VERSIONS:
            store.remove_version(self.spark, self.root, self._written.pop(0))
