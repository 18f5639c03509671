"""Full snapshots of a streaming aggregation, written after every batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashmart.functions.expressions import aliased_columns
from crashmart.runtime import files
from crashmart.sources.inline import inline_table

_NUM_SLOTS = 3
_COMMIT_MARKER = "_BATCH"


class SnapshotStore:
    """Store snapshots in rotating directories, adding a commit marker once each is complete.

    An interrupted write never corrupts the last committed snapshot, and a retried batch can
    still read the previous one.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def _slot(self, batch_id: int) -> str:
        return f"{self._folder}/snapshot-{batch_id % _NUM_SLOTS}"

    def batches(self) -> list[int]:
        """Return the IDs of batches that have a committed snapshot."""
        markers = [f"{self._slot(slot)}/{_COMMIT_MARKER}" for slot in range(_NUM_SLOTS)]
        existing_markers = [
            marker for marker in markers if files.exists(self._spark, marker)
        ]
        return [
            int(files.read_text(self._spark, marker)) for marker in existing_markers
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to batch IDs below ``before``.

        Returns an empty DataFrame if there is no such snapshot.
        """
        batch_ids = [
            batch_id
            for batch_id in self.batches()
            if before is None or batch_id < before
        ]
        if not batch_ids:
            return inline_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._slot(max(batch_ids)))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit the full snapshot for a batch."""
        df.write.mode("overwrite").parquet(self._slot(batch_id))
        files.create_text(
            self._spark, self._slot(batch_id), _COMMIT_MARKER, str(batch_id)
        )

    def add(self, changes: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Write the previous totals plus ``changes``, dropping groups whose measures are all 0."""
        measures = [name for name in changes.columns if name not in keys]
        totals = (
            self.read(before=batch_id)
            .unionByName(changes)
            .groupBy(*keys)
            .agg(*aliased_columns(**{name: f"sum({name})" for name in measures}))
        )
        self.write(
            totals.filter(" OR ".join(f"{name} != 0" for name in measures)), batch_id
        )
