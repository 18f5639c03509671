"""End-to-end tests for each CLI command, from input table to output files."""

import os
from collections import Counter

import pytest

from crashmart.llm.cli import main
from tests.llm.corpora import generate_prose, write_tables
from tests.support.compare import rows, sorted_rows

# The toxic text, boilerplate and URLs are synthetic test data.
TOXIC = set(range(0, 100, 10))
JUNK = set(range(5, 100, 10))
TEXTS = [
    (
        f"### BUY | {n} | $$$"
        if n in JUNK
        else generate_prose(n, 60) + " you idiot." * (n in TOXIC)
    )
    for n in range(100)
]
TEXTS += [TEXTS[1], TEXTS[2] + " MIT license."]
IDS = set(range(len(TEXTS)))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on a table and reads the given output subpath."""
    write_tables(
        tmp_path,
        documents=[
            (n, text, "web" if n % 2 else "it's=new") for n, text in enumerate(TEXTS)
        ],
        labels=[(n, int(n not in JUNK), int(n in TOXIC)) for n in range(90)],
        pages=[
            (n, f"http://a.test/{path}", "<p>fine</p>")
            for n, path in enumerate(["x", "y"])
        ],
    )

    def run_command(name, *options, table="documents", part=""):
        output = tmp_path / "output"
        assert (
            main([name, *map(str, (tmp_path / f"{table}.parquet", output, *options))])
            == 0
        )
        return spark.read.parquet(str(output / part))

    return run_command


@pytest.mark.parametrize(
    ("name", "dropped"), [("drop-toxic", TOXIC), ("drop-boilerplate", JUNK)]
)
def test_filters_trained_on_labels_drop_expected_documents(
    run, tmp_path, name, dropped
):
    filtered = run(name, "--labels", tmp_path / "labels.parquet")
    assert filtered.columns == ["doc_id", "text", "source"]
    assert sorted_rows(filtered, "doc_id") == [(n,) for n in sorted(IDS - dropped)]


@pytest.mark.parametrize(
    ("name", "dropped"), [("dedup", {1}), ("near-dedup", {100, 101})]
)
def test_dedup_removes_duplicates(run, name, dropped):
    assert sorted_rows(run(name), "doc_id") == [(n,) for n in sorted(IDS - dropped)]


def test_every_document_is_scored(run):
    assert sorted_rows(run("score").filter("score < 0"), "doc_id") == [
        (n,) for n in sorted(IDS)
    ]


def test_license_matches_are_listed(run):
    assert rows(run("licenses"), "doc_id", "label", "first_word") == [(101, "mit", 60)]


def test_longest_matching_url_rule_takes_precedence(run):
    result = run("urls", "--block", "test", "--allow", "a.test/y", table="pages")
    assert sorted_rows(result, "page_id", "verdict") == [(0, "block"), (1, "allow")]


def test_mix_excludes_zero_weight_source(run):
    mixed = run("mix", "--weight", "it's=new=0", "--budget", 9, "--max-epochs", 2)
    assert Counter(rows(mixed, "doc_id")) == {(n,): 2 for n in IDS if n % 2}


def test_shard_manifest_counts_every_document(run):
    manifest = dict(rows(run("shard", "--shards", 3, part="manifest"), "shard", "rows"))
    assert set(manifest) == {0, 1, 2} and sum(manifest.values()) == len(TEXTS)


def test_pack_fills_all_sequences_except_last(run):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = sorted_rows(
        run("pack", "--tokenizer", tokenizer, "--end-id", 1, "--length", 512)
    )
    assert {len(ids) for _, ids, _ in sequences} == {4 * 512}
    assert {n_tokens for *_, n_tokens in sequences[:-1]} == {512}


def test_rejects_existing_output_directory(spark, tmp_path, capsys):
    assert main(["shard", "unread", str(tmp_path), "--shards", "2"]) == 1
    assert "exists already" in capsys.readouterr().err
