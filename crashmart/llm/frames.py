"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashmart.functions.expressions import aliased_columns
from crashmart.operators.repeats import flag_duplicate_candidates
from crashmart.runtime.scratch import ScratchDir
from crashmart.runtime.session import default_settings

# SQL regex literal matching a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

# Distinguishes duplicate rows. Materialize before use, as a retried task may assign different IDs.
ROW_ID_EXPR = "monotonically_increasing_id()"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table such as ``documents``, ``labels`` or ``pages`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a scratch directory for an operator's intermediate results and delete it on exit.

    A result materialized there no longer needs its shuffle files, so eager shuffle cleanup is
    enabled. Disk usage then peaks at the largest step instead of accumulating.
    """
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF), ScratchDir(spark) as scratch:
        yield scratch


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that lazy results can still read it after the operator returns."""
    return ScratchDir(df.sparkSession).until_exit().keep(df)


class PassthroughColumns:
    """Temporarily aliases input columns to avoid name collisions with an operator's columns.

    ``rows`` holds the aliased columns, excluding those in ``without``, plus the ``own``
    expressions, which refer to the original column names.
    """

    def __init__(
        self, table: DataFrame, without: Sequence[str] = (), /, **own: str
    ) -> None:
        names = {f"_carried{index}": name for index, name in enumerate(table.columns)}
        self._names = {
            alias: name for alias, name in names.items() if name not in without
        }
        self.rows = (
            table.select("*", *aliased_columns(**own))
            .toDF(*names, *own)
            .select(*self._names, *own)
        )

    def restore(self, df: DataFrame, *new_columns: str) -> DataFrame:
        """Restore the input columns and append ``new_columns``, replacing any of the same name."""
        retained_names = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in new_columns
        }
        return df.select(*retained_names, *new_columns).toDF(
            *retained_names.values(), *new_columns
        )


def row_key(*columns: str) -> str:
    """Return SQL for a non-null join key built from ``doc_id`` and a hash of ``columns``."""
    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return f"concat_ws(':', string(doc_id), string(xxhash64({hash_args})))"


def deduplicate_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row per ``row_key``. ``keys`` is a materialized table with every row's key.

    Only rows with duplicate keys need a shuffle, and each task emits one row per key. This keeps
    a heavily duplicated row from skewing later stages.
    """
    if keys.groupBy("row_key").count().filter("count > 1").isEmpty():
        return df
    flagged = flag_duplicate_candidates(
        df, "row_key", ScratchDir(df.sparkSession).until_exit(), keys
    )
    deduplicated = flagged.filter("repeats").dropDuplicates(["row_key"])
    return flagged.filter("NOT repeats").unionByName(deduplicated).drop("repeats")


def select_rows_by_key(
    docs: DataFrame, key_expr: str, keys: DataFrame, selection: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` in ``selection``, repeated ``copies`` times.

    ``key_expr`` is the expression that produced ``row_key`` in the materialized table ``keys``,
    which holds every row's key.
    """
    passthrough = PassthroughColumns(docs, row_key=key_expr)
    selected_keys = (
        selection.select("row_key", "copies").filter("copies > 0").hint("merge")
    )
    selected_rows = deduplicate_by_key(passthrough.rows, keys).join(
        selected_keys, "row_key"
    )
    return passthrough.restore(
        selected_rows.selectExpr("*", "explode(sequence(1, copies))")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts with their binary ``label_columns``.

    Sampling depends only on the IDs. Rows with a null ID, null text or all-null labels are
    excluded. Conflicting labels for the same ID or text resolve to the maximum.
    """
    max_labels = aliased_columns(
        **{name: f"max(int(`{name}`))" for name in label_columns}
    )
    valid_labels = labels.dropna(subset=["doc_id"]).dropna(
        how="all", subset=list(label_columns)
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(*max_labels)
    sampled_labels = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    texts_by_id = texts.groupBy("doc_id").agg(F.max("text").alias("text"), *max_labels)
    return texts_by_id.groupBy("text").agg(*max_labels)
