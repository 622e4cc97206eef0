"""Personal data against plain Python over texts, addresses and numbers made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from cohortlens.llm import jobs
from cohortlens.llm.personal_data import find_personal_data, sanitise

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += sum(divmod(digit * 2, 10)) if i % 2 else digit
    return total % 10 == 0


def _holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(part) <= 255 for part in value.split(".") if part.isdigit()),
            "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def _spans(text: str) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, pattern in KINDS.items()
            for m in re.finditer(pattern, text) if _holds(kind, m.group())]


def _revealing(texts: list[str], least: float) -> dict[str, set[str]]:
    """Every pair of a value and a term of one text, each measured by itself."""
    texts = sorted({text for text in texts if text})
    values = [{(kind, text[a:b]) for kind, a, b in _spans(text)} for text in texts]
    terms = [set(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.lower())) for text in texts]
    out = {text: set() for text in texts}
    for text, mine, words in zip(texts, values, terms):
        for value in mine:
            with_value = [i for i, other in enumerate(values) if value in other]
            own = math.log(len(texts) / len(with_value))
            for term in words:
                n, both = sum(term in other for other in terms), sum(term in terms[i] for i in with_value)
                mutual = math.log(len(texts) * both / (n * len(with_value)))
                if own > 0 and mutual >= least * own - 1e-9:
                    out[text].add(term)
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    words = ["ann", "bo", "smith", "Ürün", "wrote", "the", "letter", "李雷", "\U0001F511", "x1y", "of", "may"] + [
        "".join(draw.choices("abcde", k=3)) for _ in range(60)]
    rare = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    data = ["a.b@c.de", "joe@smith.example", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+49 (30) 1234-567", "+1 23", "1.2.3.4.5", "x@y", "00004111111111111111"]
    made = [" ".join(draw.choice(data if draw.random() < 0.06 else rare if draw.random() < 0.1 else words) + draw.choice(["", "", ",", "\n"])
                     for _ in range(draw.randrange(1, 50))) for _ in range(60)]
    return [*made, made[3], made[3], made[5], "", None, "a" * 2000 + "@", "1" * 2000, "4111 1111 1111 1111"]


@pytest.mark.parametrize("least", [0.95, 0.5])
def test_terms_equal_measuring_every_pair(spark, texts, least):
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)], "doc_id long, text string, terms string")
    expected = _revealing(texts, least)
    some = 0
    for row in find_personal_data(docs.repartition(5), least).collect():
        text = texts[row["doc_id"]] or ""
        taken = _spans(text)
        want = [(m.start(), m.end()) for m in re.finditer(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
                if m.group().lower() in expected.get(text, ()) and not any(a < m.end() and m.start() < b for _, a, b in taken)]
        assert [(t["start"], t["end"]) for t in row["terms"]] == want
        some += len(want)
    assert some > 20


def test_counts_and_places_of_the_query(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in jobs.personal_data(spark, str(tmp_path)).collect():
        spans = _spans(texts[row["doc_id"]] or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(kind == k for k, _, _ in spans) for kind in KINDS]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert row["spans"].startswith(listed)


def test_sanitised_copies_without_ids(spark):
    """A column named like one used inside stays as it is."""
    text = "mail zed to zed@x.example now"
    rows = [(None, text, 1), (None, text, 2), (None, None, 3), (4, "mail now to all", 4)]
    clean = sanitise(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert sorted((r["spans"], r["text"]) for r in clean if r["text"]) == [
        (1, "mail [term] to [email] now"), (2, "mail [term] to [email] now"), (4, "mail now to all")]
