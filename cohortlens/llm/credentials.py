"""Secrets in texts: patterns, and credentials whose parts stand near each other.

A labelled secret, an access key or a long hex string is reported wherever it stands.  A
short password or a random-looking word is not, as most such words are harmless.  It is
reported only where an access identifier (an account name, an address, an access key)
begins within its scope, the stretch of text around it.  The identifiers and endpoints
(hosts, URLs, IP numbers) in the scope of a reported secret are reported as its parts.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import settled
from cohortlens.session import ship_package

_SET = r"""["']?\x20*[:=]\x20*["']?"""
_LABELS = ("password", "passwd", "secret", "token", "api_key", "apikey")

#: Secrets that are reported anywhere: pattern, group to measure, its least length.
STRONG = {
    "assign": (re.compile(rf"((?i:password|passwd|secret|token|api_?key)){_SET}([A-Za-z0-9+/_.=-]+)", re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}

#: What the value beside a label is part of.
LABELLED = {
    "secret": {*_LABELS, "pass", "pwd", "passphrase", "private_key", "credential", "credentials", "auth", "bearer"},
    "identifier": {"user", "username", "user_name", "user_id", "login", "account", "client_id", "access_key_id"},
    "endpoint": {"host", "hostname", "server", "endpoint", "url", "database"},
}
_FIELD = re.compile(rf"""(?<![A-Za-z_])([A-Za-z_]{{3,13}}+){_SET}([^\x00-\x20"',;<>|]{{3,}})""")

#: Parts that show by their form; the named groups say what they are.
FORMS = {
    "@": re.compile(r"(?<![A-Za-z0-9._%+-])(?P<identifier>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"),
    "://": re.compile(r"://(?:(?P<identifier>[^\x00-\x20:/@]++):(?P<secret>[^\x00-\x20:/@]++)@)?"
                      r"(?P<endpoint>[A-Za-z0-9.-]+(?::[0-9]+)?)"),
    ".": re.compile(r"(?<![0-9.])(?P<endpoint>(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?)(?![0-9.])"),
    # A word of 16 or more characters with small letters, capitals and digits.
    "": re.compile(r"(?<![A-Za-z0-9+/_-])(?P<secret>(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                   r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}+)"),
}

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = [*STRONG, *LABELLED]

_SPAN = "struct<start:int,rank:int,end:int>"


def strong_secrets(text: str) -> list[tuple[int, int, int]]:
    """``start, rank of the kind, end`` of the secrets that need no other part, in order."""
    found = []
    lowered = text.lower()
    for rank, (kind, (pattern, group, least)) in enumerate(STRONG.items()):
        if kind != "assign" or any(label in lowered for label in _LABELS):
            found += [(m.start(), rank, m.end()) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return sorted(found)


def weak_parts(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``start, rank of the kind, end`` of parts of credentials outside the strong secrets."""
    pieces, at = [], 0
    for start, _, end in strong:
        if end > at:
            pieces += [text[at:start], "\0" * (end - max(at, start))]
            at = end
    text = "".join(pieces) + text[at:]
    found = set()
    for match in _FIELD.finditer(text):
        label = match.group(1).lower()
        found.update((match.start(2), KINDS.index(role), match.end(2))
                     for role, labels in LABELLED.items() if label in labels)
    for sign, pattern in FORMS.items():
        if sign in text:
            found.update((match.start(role), KINDS.index(role), match.end(role))
                         for match in pattern.finditer(text) for role in pattern.groupindex if match.group(role))
    # What is hidden in a password field or in a URL may look like an address too.
    hidden = {start for start, rank, _ in found if KINDS[rank] == "secret"}
    return sorted(part for part in found if KINDS[part[1]] == "secret" or part[0] not in hidden)


def find_parts(docs: DataFrame) -> DataFrame:
    """``doc_id, strong, weak`` of every whole text: the secrets and the possible parts.

    Both are arrays of start, rank of the kind in ``KINDS`` and end, in code points.
    """
    ship_package(docs.sparkSession)
    span = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            strong = [strong_secrets(text) for text in texts]
            weak = [weak_parts(text, found) for text, found in zip(texts, strong, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strong, span), pa.array(weak, span)],
                                             ["doc_id", "strong", "weak"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, strong array<{_SPAN}>, weak array<{_SPAN}>")


def _of(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["rank"].isin([KINDS.index(kind) for kind in kinds]))


def link_credentials(parts: DataFrame, reach: int = 200) -> DataFrame:
    """``row, secret, part``: each secret with each other part that begins in its scope.

    The scope goes from ``reach`` characters before the secret to ``reach`` after it.  Rows
    are joined by cells of that length, so the work grows with the text and not with the
    square of its secrets.
    """
    everything = F.concat("strong", "weak")
    secrets = (parts.select("row", F.explode(_of(everything, "assign", "hex", "secret")).alias("secret"))
               .select("*", F.explode(F.sequence(F.floor((F.col("secret.start") - reach) / reach),
                                                 F.floor((F.col("secret.end") + reach) / reach))).alias("cell")))
    others = (parts.select("row", F.explode(_of(everything, "access", "identifier", "endpoint")).alias("part"))
              .select("*", F.floor(F.col("part.start") / reach).alias("cell")))
    within = F.col("part.start").between(F.col("secret.start") - reach, F.col("secret.end") + reach)
    return secrets.join(others, ["row", "cell"]).where(within).select("row", "secret", "part")


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id, found, linked``: the secrets of each whole text, and the parts linked to them.

    Both are arrays of start, rank of the kind in ``KINDS`` and end.  ``found`` holds what
    the patterns report anywhere, ``linked`` the weak secrets with an identifier in their
    scope and the identifiers and endpoints in the scope of any reported secret.

    A null or empty text has none.  Each row stands for itself, so repeated rows and rows
    without an id each get their own result.  Other columns of the table are not read.
    """
    parts = settled(find_parts(docs).withColumn("row", F.monotonically_increasing_id()))
    named = F.col("part.rank") != KINDS.index("endpoint")
    weak = F.col("secret.rank") == KINDS.index("secret")
    linked = (link_credentials(parts.where(F.size("weak") > 0), reach)
              .groupBy("row", "secret").agg(F.collect_set("part").alias("parts"), F.max(named).alias("named"))
              .where(~weak | F.col("named"))
              .select("row", F.explode(F.concat(F.array("secret"), "parts")).alias("part"))
              .where(F.col("part.rank") >= len(STRONG))
              .groupBy("row").agg(F.sort_array(F.collect_set("part")).alias("linked")))
    return parts.join(linked, "row", "left").select(
        "doc_id", F.col("strong").alias("found"),
        F.coalesce("linked", F.array().cast(f"array<{_SPAN}>")).alias("linked"))
