"""List delivered files and extract files from an archive table into a folder.

A *listing* is a DataFrame with one row per file: ``file_name``, ``path`` and ``size``.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import batched
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from crashmart.functions.expressions import literal, aliased_columns
from crashmart.runtime import files
from crashmart.runtime.scratch import ScratchDir
from crashmart.runtime.session import default_settings
from crashmart.sources.inline import inline_table

_LISTING = pa.schema(
    {"file_name": pa.string(), "path": pa.string(), "size": pa.int64()}
)

# File names are untrusted. Hashing prevents overlong names, path traversal and hidden files.
_UNPACKED_NAME = "sha2(file_name, 256) || '.dbf'"

# Send files to Python workers a few chunks at a time to bound memory use for any file size.
PIECE_BYTES = 1 << 20
_FEW_PIECES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * PIECE_BYTES)}
_ENTRIES_PER_BATCH = 1024


class FileSystemCache:
    """Cache of Arrow file systems for Hadoop-style paths, so each connects once per task."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system for ``path`` and the path within that file system."""
        scheme, authority, rest = re.fullmatch(
            r"(?s)(\w+:)?(//[^/]*)?(.*)", path
        ).groups("")
        root = f"{re.sub('^s3[an]:', 's3:', scheme or 'file:')}{authority or '//'}/"
        if root not in self._connected:
            self._connected[root] = fs.FileSystem.from_uri(quote(root, safe=":/@"))
        filesystem, prefix = self._connected[root]
        return filesystem, prefix.rstrip("/") + rest


def list_files(
    spark: SparkSession, paths: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """List the given files and, recursively, the ``.dbf`` files in the given folders.

    A file found in a folder is named by its path relative to that folder. Missing paths raise
    an error, as do duplicate names, since names determine the load order.
    """
    missing = [path for path in paths if not files.exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")

    roots = [("", files.qualify_path(spark, path), None) for path in paths]
    listing = inline_table(spark, roots, from_arrow_schema(_LISTING))
    # A null size marks a path not yet listed. Folders at the same depth are listed in parallel.
    while not (pending := listing.where("size IS NULL")).isEmpty():
        repartitioned = pending.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries = repartitioned.mapInArrow(_list_entries, listing.schema)
        listing = scratch.keep(listing.where("size IS NOT NULL").union(entries))
    duplicate = listing.groupBy("file_name").count().where("count > 1").first()
    if duplicate:
        raise ValueError(f"more than one input is named {duplicate.file_name}")
    return listing


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield listing rows for each input file and each input folder's DBF files and subfolders."""
    fs_cache = FileSystemCache()
    for row in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = fs_cache.resolve(row["path"])
        info = filesystem.get_file_info(path)
        entries = (
            [info] if info.is_file else filesystem.get_file_info(fs.FileSelector(path))
        )
        rows = (
            {
                "file_name": posixpath.join(row["file_name"], entry.base_name),
                "path": row["path"] + entry.path.removeprefix(path),
                "size": entry.size if entry.is_file else None,
            }
            for entry in entries
            if info.is_file or not entry.is_file or entry.extension.lower() == "dbf"
        )
        for batch_rows in batched(rows, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(batch_rows), _LISTING)


def unpack_archive(
    archive: DataFrame,
    folder: str,
    scratch: ScratchDir,
    partition_by: Sequence[str] = ("file_year",),
) -> DataFrame:
    """Write each row's ``content`` to a file under ``folder`` and list them by original name.

    Files are partitioned by ``partition_by`` into subfolders such as ``file_year=2021``. Each is
    renamed into place only when complete, so task retries and streaming readers are safe.
    """
    root = literal(files.qualify_path(archive.sparkSession, folder))
    partition_dirs = [f"'{column}=' || {column}" for column in partition_by]
    path = f"concat_ws('/', {', '.join([root, *partition_dirs, _UNPACKED_NAME])})"
    listing_cols = aliased_columns(
        file_name="file_name", path=path, size="bigint(length(content))"
    )
    offsets = aliased_columns(
        start=f"explode(sequence(0, greatest(length(content) - 1, 0), {PIECE_BYTES}))"
    )
    chunk_cols = aliased_columns(
        opens="start = 0",
        closes=f"size - start <= {PIECE_BYTES}",
        piece=f"substring(content, start + 1, {PIECE_BYTES})",
    )
    chunks = (
        archive.select(*listing_cols, "content")
        .select("*", *offsets)
        .select(*_LISTING.names, *chunk_cols)
    )
    with default_settings(archive.sparkSession, _FEW_PIECES):
        return scratch.keep(
            chunks.mapInArrow(_write_pieces, from_arrow_schema(_LISTING))
        )


def _write_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write files from consecutive chunks, which may span batches, and yield their listing rows."""
    fs_cache = FileSystemCache()
    with ExitStack() as stack:
        for batch in batches:
            metadata = (batch[name].to_pylist() for name in ("path", "opens", "closes"))
            for path, is_first, is_last, chunk in zip(*metadata, batch["piece"]):
                if is_first:
                    filesystem, target = fs_cache.resolve(path)
                    parent = target.rpartition("/")[0]
                    temp_path = f"{parent}/_draft-{uuid4().hex}"
                    filesystem.create_dir(parent)
                    stream = stack.enter_context(
                        filesystem.open_output_stream(temp_path)
                    )
                stream.write(chunk.as_buffer())
                if is_last:
                    stack.close()
                    filesystem.move(temp_path, target)
            yield batch.select(_LISTING.names).filter(batch["closes"])


def with_archived_names(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Replace each unpacked file's hashed ``file_name`` with its original name in the archive."""
    name_lookup = archive.select(
        *aliased_columns(archived="file_name", file_name=_UNPACKED_NAME)
    )
    joined = rows.join(name_lookup, "file_name").drop("file_name")
    return joined.withColumnRenamed("archived", "file_name").select(rows.columns)
