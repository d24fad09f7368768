import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    TABLES,
    generate_text,
    write_corpus,
)
from tests.support import load_rows, sample_dir


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Return the smallest sample with edge-case rows and conflicting columns in every table."""
    tables = {name: load_rows(sample_dir("sf0.001"), name) for name in TABLES}
    sources = [None, "", "Z", "é", "\uffff", "🎬"]
    tables["documents"] += [
        {
            "doc_id": doc_id,
            "text": text,
            "source": sources[len(text or "") % len(sources)],
        }
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    tables["labels"] += [
        {"doc_id": doc_id, "quality": label, "toxic": label and 0}
        for doc_id, label in [
            (None, 1),
            (10_000, 0),
            (10_001, None),
            (20_000, 1),
            (20_000, 1),
        ]
    ]
    urls = [None, "http://a.example/a b\r\nWARC-Type: x", "http://é.example/%20"]
    pages = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "x" * 99, "é" * 50, "\r\n\r\nWARC/1.1\r\n" * 20] * 2,
            start=10_000,
        ),
        *[
            (-5, generate_text(7, 50)),
            (-5, generate_text(7, 50)),
            (None, generate_text(7, 50)),
            (9_999, generate_text(7, 50)),
        ],
        *[(None, generate_text(8, 50))] * 2,
    ]
    tables["pages"] += [
        {"page_id": page_id, "html": html, "url": urls[index % len(urls)]}
        for index, (page_id, html) in enumerate(pages)
    ]
    return write_corpus(tmp_path_factory.mktemp("odd corpus"), **tables)


@pytest.fixture(scope="session")
def odd_documents(odd_corpus):
    return load_rows(odd_corpus, "documents")


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def large_corpus():
    """Return a sample with enough labelled documents to evaluate a classifier."""
    return sample_dir("sf0.1")
