"""Dataset fixtures that every corpus query is tested against."""

import pytest

from crashmart.llm import words
from tests.llm.corpora import edge_case_documents, generate_prose, write_tables

# Synthetic URLs for testing.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://",
        "http://com",
        "http://com/",
        "x://COM/?a=/b",
    ),
    *(
        "https://WWW.Example.com/en/1",
        "https://m.www.example.com/en/",
        "http://example.com/EN/",
    ),
    *(
        "http://example.com/en",
        "http://badexample.com/en/2",
        "http://example.com:80/en/",
    ),
    *(
        "http://a.net/es/#x",
        "http://a.net?/fr/",
        "http://a.net#/fr/",
        "http://É.NET/fr/a\nb",
    ),
    *(
        "http://a.org/go?to=http://b.net/es/",
        "http://a.org" + "/deep" * 3_000,
        "http://a.org//",
    ),
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [
        (150, 1, 0),
        (150, 0, 1),
        (None, 1, 1),
        (0, None, None),
        (-30, 1, 0),
        (170, 1, 0),
    ]
    bodies = [None, "", f"<p>{generate_prose(0, 40)}</p>", "<script>" * 500]
    pages = [(n or None, url, bodies[n % 4]) for n, url in enumerate(EDGE_CASE_URLS)]
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=edge_case_documents(),
        labels=[*labels, (110, 0, 0), (7, 1, 1)],
        pages=pages + pages[8:10],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request, monkeypatch):
    """Parametrize a test over the sample, edge-case and empty corpora, using a small slice size."""
    monkeypatch.setattr(words, "SLICE_BYTES", 100_000)
    return request.getfixturevalue(request.param)
