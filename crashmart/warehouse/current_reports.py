"""A merge-on-read table holding the current version of each live feed report."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from crashmart.functions.expressions import aliased_columns
from crashmart.operators.lookups import get_latest_per_key
from crashmart.plans.feed import (
    IS_ACTIVE_ACCIDENT,
    VERSION_SCHEMA,
    select_version_columns,
)
from crashmart.runtime import files
from crashmart.runtime.scratch import ScratchDir
from crashmart.sources.inline import inline_table

# Number of deltas in one size tier that triggers compaction into a single delta.
COMPACTION_THRESHOLD = 8
_PROBED_RANGES = 32


class CurrentReportStore:
    """Store the latest revision of each folio as deltas that are merged on read.

    A merge writes only its own batch. Size-tiered compaction keeps the number of deltas low and
    rewrites each version only a logarithmic number of times. Withdrawn reports are kept as
    tombstones so that a late-arriving older version cannot restore them.

    Each delta is written to an unused directory and is committed once a numbered manifest lists
    it. Merges are therefore atomic, even if interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._path = f"{folder}/current_reports"

    def _note(self, manifest_id: int) -> str:
        return f"{self._path}/_notes/{manifest_id:010d}.json"

    def _deltas(self) -> dict[str, int]:
        """Return each active delta's directory name and size tier from the latest manifest."""
        manifest_id = files.count_numbered_files(self._spark, self._note)
        return (
            json.loads(files.read_text(self._spark, self._note(manifest_id)))
            if manifest_id
            else {}
        )

    def _versions(self, deltas: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{delta}" for delta in deltas]
        if not paths:
            return inline_table(self._spark, [], VERSION_SCHEMA)
        return self._spark.read.schema(VERSION_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        """Read the current version of every folio."""
        return get_latest_per_key(self._versions(self._deltas()), ["folio"], "revision")

    def read_folios(self, keys_df: DataFrame) -> DataFrame:
        """Read the current versions of the folios in ``keys_df``.

        Files are sorted by folio, so predicate pushdown skips data outside the requested ranges.
        """
        low, high = (
            bound or 0
            for bound in keys_df.selectExpr("min(folio)", "max(folio)").first()
        )
        buckets = keys_df.groupBy(
            *aliased_columns(run=f"folio DIV {(high - low) // _PROBED_RANGES + 1}")
        )
        ranges = buckets.agg(
            *aliased_columns(low="min(folio)", high="max(folio)")
        ).collect()
        range_filter = (
            " OR ".join(f"folio BETWEEN {row.low} AND {row.high}" for row in ranges)
            or "false"
        )
        matched_df = (
            self._versions(self._deltas())
            .filter(range_filter)
            .join(keys_df, "folio", "left_semi")
        )
        return get_latest_per_key(matched_df, ["folio"], "revision")

    def accidents(self) -> DataFrame:
        """Return the current reports that are not withdrawn and have a valid date and place."""
        return self.read().filter(IS_ACTIVE_ACCIDENT).drop("withdrawn")

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch of report versions, including withdrawals.

        The highest revision wins, so batches can be applied in any order and more than once.
        """
        deltas = self._add(updates_df, self._deltas(), replacing=[])
        while full_tiers := [
            tier
            for tier, n in Counter(deltas.values()).items()
            if n >= COMPACTION_THRESHOLD
        ]:
            to_compact = [
                delta for delta, tier in deltas.items() if tier == min(full_tiers)
            ]
            deltas = self._add(self._versions(to_compact), deltas, replacing=to_compact)

    def _add(
        self, df: DataFrame, deltas: dict[str, int], replacing: list[str]
    ) -> dict[str, int]:
        name = next(name for n in count() if (name := f"delta-{n}") not in deltas)
        latest_df = get_latest_per_key(df, ["folio"], "revision").sortWithinPartitions(
            "folio"
        )
        latest_df.write.mode("overwrite").parquet(f"{self._path}/{name}")
        tier = int(
            math.log(
                files.total_bytes(self._spark, f"{self._path}/{name}"),
                COMPACTION_THRESHOLD,
            )
        )

        deltas = {
            delta: deltas[delta] for delta in deltas if delta not in replacing
        } | {name: tier}
        manifest_path = self._note(
            files.count_numbered_files(self._spark, self._note) + 1
        )
        files.create_text(
            self._spark, *manifest_path.rsplit("/", 1), json.dumps(deltas)
        )
        return deltas

    def merge_by_month(self, messages: DataFrame) -> None:
        """Merge a backlog of messages, one batch per calendar month of ``sent_at``."""
        with ScratchDir(self._spark) as scratch:
            backlog_dir = scratch.path("backlog")
            versions_df = select_version_columns(
                messages, month="year(sent_at) * 100 + month(sent_at)"
            )
            versions_df.write.partitionBy("month").parquet(backlog_dir)
            for month in files.list_names(self._spark, backlog_dir):
                self.merge(
                    self._spark.read.schema(VERSION_SCHEMA).parquet(
                        f"{backlog_dir}/{month}"
                    )
                )
