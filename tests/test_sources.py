import os

import pytest

from tests.conftest import EVENTS_DDL, LINES_DDL, ts
from wordmill.sources import corpus as CO
from wordmill.sources.skip_lists import scan_skip_list_files, scan_skip_list_table
from wordmill.sources.text_folder import scan_text_corpus, tag_document_id


@pytest.fixture()
def feed(spark):
    """A made-up line feed and change feed with versions, copies, deletions and unreadable paths."""
    lines = [
        ("a.txt", 0, "old text", ts(1)),
        ("a.txt", 0, "new text", ts(3)),
        ("a.txt", 9, "second line\r", ts(3)),
        ("a.txt", 9, "second line\r", ts(3)),  # re-delivered copy
        ("gone.txt", 0, "bye", ts(2)),
        ("back.txt", 0, "deleted then rewritten", ts(5)),
        ("archive/x.txt", 0, "skipped", ts(1)),
        ("_tmp", 0, "skipped", ts(1)),
        (".hidden", 0, "skipped", ts(1)),
        ("empty", 0, "", ts(1)),
    ]
    events = [
        (1, "a.txt", "added", ts(1), ts(1, 1), 9, "en"),
        (2, "a.txt", "modified", ts(3), ts(3, 1), 22, "fr"),
        (2, "a.txt", "modified", ts(3), ts(3, 1), 22, "fr"),
        (3, "gone.txt", "added", ts(2), ts(2, 1), 4, None),
        (4, "gone.txt", "deleted", None, ts(4), None, None),
        (5, "back.txt", "deleted", None, ts(4), None, None),
        (6, "back.txt", "added", ts(5), ts(5, 1), None, "de"),
        (7, "never.txt", "deleted", None, ts(6), None, None),
    ]
    return spark.createDataFrame(lines, LINES_DDL), spark.createDataFrame(events, EVENTS_DDL)


def test_current_corpus(spark, feed):
    lines, events = feed
    got = sorted((r.doc_id, r.offset, r.text) for r in CO.current_corpus(lines, events).collect())
    assert got == [
        ("a.txt", 0, "new text"),
        ("a.txt", 9, "second line\r"),
        ("back.txt", 0, "deleted then rewritten"),
        ("empty", 0, ""),
    ]


def test_corpus_as_of(spark, feed):
    lines, events = feed
    got = sorted((r.doc_id, r.text) for r in CO.current_corpus(lines, events, "2026-09-02 12:00:00").collect())
    assert got == [("a.txt", "old text"), ("empty", ""), ("gone.txt", "bye")]


def test_current_files(spark, feed):
    _, events = feed
    got = {r.path: r for r in CO.current_files(events).collect()}
    assert got["a.txt"].size_bytes == 22 and got["a.txt"].lang == "fr" and got["a.txt"].n_events == 2
    assert got["gone.txt"].deleted and not got["back.txt"].deleted and got["never.txt"].deleted
    assert got["never.txt"].modified_at is None and got["never.txt"].lang is None


def test_skip_list_entries_are_literal(spark, scratch):
    rows = [("l", 1, "the, \t9"), ("l", 2, "AND"), ("l", 3, "d.g"), ("l", 4, " cat"), ("l", 5, ""), ("l", 6, "to\r"), ("l", 7, "the"), ("m", 1, "x")]
    table = spark.createDataFrame(rows, "list_name string, line_no bigint, line string")
    assert sorted(r.entry for r in scan_skip_list_table(table, "l").collect()) == sorted(["the", "AND", "d.g", " cat", "", "to\r"])
    assert scan_skip_list_table(table, ["l", "m"]).count() == 7
    assert scan_skip_list_table(table, "missing").count() == 0
    path = os.path.join(scratch, "skip.txt")
    with open(path, "w") as f:
        f.write("the, \t9\nAND\nd.g,x\n")
    assert sorted(r.entry for r in scan_skip_list_files(spark, path).collect()) == ["AND", "d.g", "the"]


def test_text_folder_names_and_line_ends(spark, scratch):
    # Made-up file names with characters that URIs encode, plus files a reader must skip.
    files = {"a b": "x y\r\nz\rw\n", "a+b": "one\n", "p%q": "\n\n", "é,1#2": "last", "_h": "no\n", ".h": "no\n", "sub/n": "no\n"}
    for name, content in files.items():
        full = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as f:
            f.write(content)
    rows = sorted((r.doc_id, r.text) for r in scan_text_corpus(spark, scratch).collect())
    assert rows == sorted([("a b", "x y"), ("a b", "z"), ("a b", "w"), ("a+b", "one"), ("p%q", ""), ("p%q", ""), ("é,1#2", "last")])
    counts = {r.doc_id: r.n_lines for r in tag_document_id(scan_text_corpus(spark, scratch)).collect()}
    assert counts == {"a b": 3, "a+b": 1, "p%q": 2, "é,1#2": 1}
