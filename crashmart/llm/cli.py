"""Run one corpus operator from a Parquet table to a new folder."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crashmart.functions.expressions import literal
from crashmart.llm.exact_dedup import drop_exact_duplicates
from crashmart.llm.frames import PassthroughColumns
from crashmart.llm.jaccard_join import drop_near_duplicates
from crashmart.llm.language_model import train_language_model
from crashmart.llm.licenses import scan_licenses
from crashmart.llm.line_quality import label_lines, train_line_model
from crashmart.llm.mixing import mix_sources
from crashmart.llm.packing import assemble_sequences, pack_by_hilbert_order
from crashmart.llm.sharding import shard_by_bytes, write_shards
from crashmart.llm.toxicity import train_toxicity_model
from crashmart.llm.url_filter import Rule, classify_urls, label_junk_pages
from crashmart.runtime import files
from crashmart.runtime.session import create_session


def _read_table_or_default(table: DataFrame, path: str | None) -> DataFrame:
    return table.sparkSession.read.parquet(path) if path else table


def drop_toxic(docs: DataFrame, args: Namespace) -> None:
    """Keep the documents that a classifier chain does not reject."""
    chain = train_toxicity_model(
        _read_table_or_default(docs, args.train),
        _read_table_or_default(docs, args.labels),
    )
    carried = PassthroughColumns(docs, text="text")
    clean = chain.score(carried.rows, args.threshold).filter("NOT rejected")
    carried.restore(clean).write.parquet(args.output)


def drop_boilerplate(docs: DataFrame, args: Namespace) -> None:
    """Keep the documents whose lines are mostly content."""
    model = train_line_model(
        _read_table_or_default(docs, args.train),
        _read_table_or_default(docs, args.labels),
    )
    carried = PassthroughColumns(docs, text="text")
    retained = label_lines(carried.rows, model, args.threshold).filter("retained")
    carried.restore(retained).write.parquet(args.output)


def dedup(docs: DataFrame, args: Namespace) -> None:
    """Keep one of equal texts."""
    drop_exact_duplicates(docs).write.parquet(args.output)


def near_dedup(docs: DataFrame, args: Namespace) -> None:
    """Keep one of each group of similar texts."""
    drop_near_duplicates(docs, args.width, args.percent).write.parquet(args.output)


def score(docs: DataFrame, args: Namespace) -> None:
    """Store each document's log10 probability under a language model."""
    train_language_model(_read_table_or_default(docs, args.train)).score(
        docs
    ).write.parquet(args.output)


def licenses(docs: DataFrame, args: Namespace) -> None:
    """Store one row for each place where a document names a license or has its wording."""
    scan_licenses(docs).selectExpr("doc_id", "inline(licenses)").write.parquet(
        args.output
    )


def urls(pages: DataFrame, args: Namespace) -> None:
    """Store each page with the verdict on its URL."""
    rules = [
        Rule(verdict, host, f"/{path}")
        for verdict in ("block", "allow")
        for host, _, path in (rule.partition("/") for rule in getattr(args, verdict))
    ]
    labels = (
        _read_table_or_default(pages, args.labels)
        if args.labels
        else label_junk_pages(pages)
    )
    classify_urls(pages, labels, rules).write.parquet(args.output)


def mix(docs: DataFrame, args: Namespace) -> None:
    """Leave out or repeat documents until the sources share the words by their weights."""
    cases = [
        f"WHEN {literal(source)} THEN {literal(weight)}"
        for source, weight in args.weight
    ]
    weight = f"CASE source {' '.join(cases)} ELSE 1 END" if cases else "1"
    mix_sources(docs, weight, args.budget, args.max_epochs).documents().write.parquet(
        args.output
    )


def shard(docs: DataFrame, args: Namespace) -> None:
    """Store shuffled shards of nearly equal size, and their manifest."""
    write_shards(shard_by_bytes(docs, args.shards), args.output)


def pack(docs: DataFrame, args: Namespace) -> None:
    """Store padded training sequences in which similar documents are neighbours."""
    pieces = pack_by_hilbert_order(docs, args.tokenizer, args.end_id, args.length)
    assemble_sequences(pieces, args.pad_id, args.length).write.parquet(args.output)


def source_weight(text: str) -> tuple[str, float]:
    """Read ``SOURCE=NUMBER``."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="crashmart.llm", description=__doc__)
    repeatable = {"action": "append", "default": []}
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable[[DataFrame, Namespace], None]) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.add_argument("input", help="a Parquet table")
        command.add_argument("output", help="a folder that does not exist yet")
        if run in (drop_toxic, drop_boilerplate, score):
            command.add_argument(
                "--train", help="the documents to learn from, if not the input"
            )
        command.set_defaults(run=run)
        return command

    for run, label, threshold in (
        (drop_toxic, "toxic", "the probability from which a document goes"),
        (
            drop_boilerplate,
            "quality",
            "the share of content from which a document stays",
        ),
    ):
        command = add(run)
        command.add_argument(
            "--labels", required=True, help=f"a table of doc_id and {label}"
        )
        command.add_argument("--threshold", type=float, default=0.5, help=threshold)
    for run in (dedup, score, licenses):
        add(run)

    command = add(near_dedup)
    command.add_argument("--width", type=int, default=5, help="words per shingle")
    command.add_argument(
        "--percent", type=int, default=75, help="the least Jaccard similarity"
    )

    command = add(urls)
    command.add_argument(
        "--labels", help="a table of url and bad; by default the html decides"
    )
    command.add_argument("--allow", metavar="HOST/PATH", **repeatable)
    command.add_argument("--block", metavar="HOST/PATH", **repeatable)

    command = add(mix)
    command.add_argument(
        "--weight",
        type=source_weight,
        metavar="SOURCE=NUMBER",
        help="others weigh 1",
        **repeatable,
    )
    command.add_argument(
        "--budget", type=float, default=1.0, help="words per word of input"
    )
    command.add_argument(
        "--max-epochs", type=int, default=3, help="the most uses of a document"
    )

    add(shard).add_argument("--shards", type=int, required=True)

    command = add(pack)
    command.add_argument(
        "--tokenizer", required=True, help="a file of the tokenizers library"
    )
    command.add_argument(
        "--end-id", type=int, required=True, help="the id after each document"
    )
    command.add_argument("--pad-id", type=int, default=0)
    command.add_argument("--length", type=int, default=2048, help="tokens per sequence")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status. Nothing that exists is ever replaced."""
    args = _build_parser().parse_args(argv)
    spark = create_session(dict(setting.split("=", 1) for setting in args.conf))
    if files.exists(spark, args.output):
        print(f"crashmart.llm: {args.output} exists already", file=sys.stderr)
        return 1
    args.run(spark.read.parquet(args.input), args)
    return 0
