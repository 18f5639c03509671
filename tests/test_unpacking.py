"""Test unpacking an archive whose files are too large to pass to Python in a single batch."""

import random
from pathlib import Path

from crashmart.sources import deliveries
from crashmart.sources.deliveries import PIECE_BYTES, unpack_archive
from tests.support.compare import rows


def test_large_files_are_unpacked_intact_in_bounded_batches(
    spark, scratch, tmp_path, monkeypatch
):
    original_write = deliveries._write_pieces
    max_batch_bytes = 6 * PIECE_BYTES

    def check_batch_size(batch):
        if batch.nbytes > max_batch_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        deliveries,
        "_write_pieces",
        lambda batches: original_write(map(check_batch_size, batches)),
    )
    # Generate synthetic file contents from random bytes.
    sizes = [0, 1, PIECE_BYTES, 11 * PIECE_BYTES + 1, PIECE_BYTES - 1]
    content_by_name = {
        f"{size}.DBF": random.Random(size).randbytes(size) for size in sizes
    }
    archive_df = spark.createDataFrame(
        list(content_by_name.items()), "file_name STRING, content BINARY"
    )
    listing = rows(
        unpack_archive(archive_df.coalesce(1), str(tmp_path), scratch, partition_by=())
    )
    assert sorted(size for _, _, size in listing) == sorted(sizes)
    for name, path, _ in listing:
        assert Path(path.removeprefix("file:")).read_bytes() == content_by_name[name]
