"""Small test corpora. All text, including the malformed samples, is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

from crashmart.sources.inline import inline_table

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Names that collide with the operators' internal or output columns.
COLLIDING_COLUMNS = (
    *(
        "_salt",
        "_carried0",
        "_range",
        "row_key",
        "copies",
        "digest",
        "mark",
        "word",
        "shared",
    ),
    *(
        "key",
        "part",
        "place",
        "node",
        "block",
        "row",
        "lot",
        "shape",
        "segments",
        "fit",
        "lines",
    ),
    *(
        "size",
        "slot",
        "Kept",
        "host",
        "verdict",
        "n_words",
        "content",
        "rejected",
        "ids",
        "a.b",
    ),
)


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, num_words, vocab_size=5_000):
    """Generate sentences of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]
    return " ".join(
        word + "." * (n % 9 == 8 or n == num_words - 1) for n, word in enumerate(words)
    )


def edge_case_documents():
    """Return documents with null, blank, unusual and very long texts, and duplicate rows, ids and texts."""
    base_text = generate_prose(1, 80)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "ONE",
            "one two",
            " one\ttwo\n",
            "two one",
        ),
        *("Émile İ STRAẞE", "émile İ STRAẞE", "ÉMILE İ straẞe"),
        "a\u00a0b c\x1cd\x85e \0 😀 e\u0301",
        *(
            "x y z\nx y z\n\n\nx y z \r\nx y z",
            "a a a a a a a a",
            "#*$ %&| <b>it's</b> 1234",
        ),
        *(
            "<|endoftext|> CC by cc-BY_sa; MIT\nlicense mit licensed",
            "the GNU General",
            "Public",
        ),
        *(
            base_text,
            base_text.upper(),
            base_text + " more",
            generate_prose(2, 30_000),
            "z" * 20_000,
        ),
    ]
    sources = ["web", "web", None, "Zine", "émile", "", "web"]
    rows = [(10 * n - 30, text, sources[n % 7]) for n, text in enumerate(texts)]
    return [
        *rows,
        *rows[18:20] * 2,
        (None, base_text, "web"),
        (None, "nameless and alone", None),
        (0, "another text under a used id", "web"),
        (2**62, None, "blank"),
    ]


def make_documents_df(spark, documents):
    """Build a DataFrame from (doc_id, text, source) tuples, or from texts assigned ids from 0."""
    rows = [
        row if isinstance(row, tuple) else (n, row, "web")
        for n, row in enumerate(documents)
    ]
    return inline_table(spark, rows, "doc_id BIGINT, text STRING, source STRING")


def with_colliding_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(result, replaced=()):
    """Assert that column names are unique and colliding columns not in ``replaced`` are unchanged."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    table = result.toArrow()
    for name in set(COLLIDING_COLUMNS) - set(replaced):
        assert table[name].unique().to_pylist() == ["mine"], name


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir, name="documents"):
    """Read a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]
