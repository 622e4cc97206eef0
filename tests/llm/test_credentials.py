"""Secrets by pattern and by linked parts.  All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from cohortlens.llm.credentials import KINDS, find_secrets


def _spans(spark, texts, **options):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, row string")
    out = {}
    for row in find_secrets(docs, **options).collect():
        named = [[(KINDS[s["rank"]], texts[row["doc_id"]][s["start"]:s["end"]]) for s in row[part]]
                 for part in ("found", "linked")]
        out[row["doc_id"]] = tuple(named)
    return [out[i] for i in range(len(texts))]


def test_strong_secrets_stand_alone(spark):
    key = "AKIA" + "Z9" * 8
    spans = _spans(spark, ["Ünï \U0001F511 PassWord = 'abcdefgh' end", f"id {key}.", "x" + "0a" * 16, "0a" * 15 + "0",
                           "token: short", "token = api_key: abcdefghij", None, "", "ſecret=abcdefghij"])
    assert spans == [([("assign", "PassWord = 'abcdefgh")], []), ([("access", key)], []), ([("hex", "0a" * 16)], []),
                     ([], []), ([], []), ([], []), ([], []), ([], []), ([], [])]


def test_weak_secret_needs_an_identifier_in_its_scope(spark):
    alone = "The password: hunter2 was on a slide."
    login = "user: carla, password: hunter2"
    far = "user: carla" + " and so on" * 40 + " password: hunter2"
    host = "server: db.example.org password: hunter2"
    url = "see ftp://carla:pa55@files.example.org/x"
    assert _spans(spark, [alone, login, far, host, url]) == [
        ([], []), ([], [("identifier", "carla"), ("secret", "hunter2")]), ([], []), ([], []),
        ([], [("identifier", "carla"), ("secret", "pa55"), ("endpoint", "files.example.org")])]


def test_parts_beside_a_strong_secret_are_linked(spark):
    secret = "token = " + "k" * 12
    text = f"From 10.20.30.40 by carla@example.org with {secret} ."
    assert _spans(spark, [text, text.replace(secret, "nothing")]) == [
        ([("assign", secret)], [("endpoint", "10.20.30.40"), ("identifier", "carla@example.org")]), ([], [])]


def test_linking_equals_comparing_all_pairs(spark):
    draw = random.Random(5)
    pieces = ["user: bobby", "pwd: abc", "host: h.example", "token=abcdefgh", "a@b.example", "1.2.3.4", "word", "more words"]
    texts = ["; ".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(40)] * 2
    expected = []
    for text in texts:
        parts = {kind: [m.span(1) for m in re.finditer(pattern, text)] for kind, pattern in {
            "strong": "(token=abcdefgh)", "secret": "pwd: (abc)", "endpoint": r"(?:host: (?=h))?(h\.example|1\.2\.3\.4)",
            "identifier": r"(?:user: )?(bobby|a@b\.example)"}.items()}
        linked = set()
        for kind in ("strong", "secret"):
            for start, end in parts[kind]:
                near = {(s, e, role) for role in ("identifier", "endpoint") for s, e in parts[role]
                        if start - 50 <= s <= end + 50}
                if kind == "strong" or any(role == "identifier" for _, _, role in near):
                    linked |= near | ({(start, end, kind)} if kind == "secret" else set())
        expected.append([(role, text[s:e]) for s, e, role in sorted(linked)])
    assert [linked for _, linked in _spans(spark, texts, reach=50)] == expected


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id int, text string"
    assert find_secrets(spark.createDataFrame([], schema)).collect() == []
    text = "login: bob7 pwd: x1y2"
    rows = find_secrets(spark.createDataFrame([(None, text)] * 3 + [(None, None)], schema)).collect()
    assert sorted(len(row["linked"]) for row in rows) == [0, 2, 2, 2]


def test_very_long_texts_take_linear_time(spark):
    texts = ["g" * 2_000_000, "0" * 2_000_000, "token " * 200_000, "1." * 500_000, "x@" * 500_000, "user: bob " * 50_000]
    assert [len(found) for found, _ in _spans(spark, texts)] == [0, 1, 0, 0, 0, 0]
