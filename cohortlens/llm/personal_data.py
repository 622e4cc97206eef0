"""Personal data: patterns, and terms that give a protected value away.

Addresses, IP numbers, card and phone numbers are found by pattern.  A name or a rare
word in the same text can reveal such a value just as well, so the corpus is asked how
much each term tells: the pointwise mutual information of term and value over the
value's own information is 1 when the term occurs in texts with that value alone.
Terms that tell too much are marked for removal in those texts.  All of it is Spark SQL
expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.texts import lower_ascii, settled

_LOCAL = r"A-Za-z0-9._%+-"
_PART = r"(?:0*(?:[0-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5]))"

#: Each kind with its pattern.  A match may start at the end of the last one or where
#: the character before cannot belong to it, which keeps long runs linear.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to match at all.
_SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

#: A character of a term: a letter, or any character beyond ASCII.
_LETTER = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"
_OTHER = r"[\x00-\x40\x5B-\x60\x7B-\x7F]"
#: Between a term and what is around it.
_EDGE = rf"(?<={_LETTER})(?={_OTHER})|(?<={_OTHER})(?={_LETTER})"

_SPAN = "array<struct<start:int,end:int,value:string>>"
_FOUND = "array<struct<kind:string,start:int,end:int,value:string>>"
_TERMS = "array<struct<start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The Luhn check over a string of digits."""
    backwards = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda acc, d: acc + d)
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def spans_of(text: Column, pattern: str, valid=lambda value: F.lit(True)) -> Column:
    """Leftmost non-overlapping matches with their places, in code points.

    Each match is read with the gap before it, so the places are running sums.
    """
    steps = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(2)).alias("value"))

    def add(acc, step):
        start = acc["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(valid(step["value"]), F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(steps, empty, add, lambda acc: acc["spans"])


def _of_kind(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    span["value"].alias("value"))


def find_patterns(docs: DataFrame) -> DataFrame:
    """``doc_id, found, text_key, text``: the valid spans of all kinds.

    ``text_key`` is a hash of the text; it and ``text`` are null where nothing was found.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = []
    for kind, pattern in PATTERNS.items():
        sign = text.contains(_SIGNS[kind]) if _SIGNS[kind] else text.rlike(r"[0-9][\x20-]?[0-9]")
        spans = spans_of(text, pattern, partial(_valid, kind))
        kinds.append(F.when(sign, F.transform(spans, partial(_of_kind, kind))).otherwise(F.array().cast(_FOUND)))
    some = F.size("found") > 0
    return docs.select("doc_id", F.concat(*kinds).alias("found"), text.alias("text")).select(
        "doc_id", "found", F.when(some, F.md5("text")).alias("text_key"), F.when(some, F.col("text")).alias("text"))


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``term, n_term``: the different texts that hold each term, copies counted once.

    The empty term stands for the text itself, so its row has the number of texts.
    """
    texts = (docs.where("text <> ''").select(F.md5("text").alias("text_key"), lower_ascii(F.col("text")).alias("text"))
             .dropDuplicates(["text_key"]))
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split("text", f"{_OTHER}+")))
    return texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))


def revealing_terms(docs: DataFrame, found: DataFrame, min_disclosure: float = 0.95) -> DataFrame:
    """``text_key, terms``: where terms stand that give away a value of the same text.

    With N different texts, n(e) of them with value e, n(t) with term t and n(t, e) with
    both, the disclosure is ln(N n(t, e) / (n(t) n(e))) over the value's own information
    ln(N / n(e)).  Values that occur in the same texts are one case, so a long list of
    them costs no more than one.
    """
    texts = found.where("text_key is not null").select("text_key", "found", "text").dropDuplicates(["text_key"])
    # Terms and what lies between them in turn: their lengths add up to their places.
    upto = F.sum(F.length("piece")).over(Window.partitionBy("text_key").orderBy("at"))
    places = settled(texts.select("text_key", F.posexplode(F.split("text", _EDGE)).alias("at", "piece"))
                     .select("text_key", "piece", upto.cast("int").alias("end"))
                     .where(F.col("piece").rlike(f"^{_LETTER}"))
                     .select("text_key", lower_ascii(F.col("piece")).alias("term"),
                             (F.col("end") - F.length("piece")).alias("start"), "end"))
    frequencies = settled(term_frequencies(docs))
    n_all = frequencies.where("term = ''").agg(F.coalesce(F.max("n_term"), F.lit(0))).first()[0]

    values = texts.select("text_key", F.explode(F.array_distinct(F.transform(
        "found", lambda hit: F.struct(hit["kind"], hit["value"])))).alias("value"))
    in_texts = values.groupBy("value").agg(F.count("*").alias("n_value"), F.bit_xor(F.xxhash64("text_key")).alias("case"))
    cases = values.join(in_texts, "value").select("text_key", "case", "n_value").distinct()
    own = F.log(F.lit(float(n_all)) / F.col("n_value"))
    # A term in more texts than this stays below the threshold, even if each holds the value.
    most = F.col("n_value") * F.exp((1 - min_disclosure) * own) * (1 + 1e-9)
    both = settled(places.select("text_key", "term").distinct().join(frequencies, "term").join(cases, "text_key")
                   .where((own > 0) & (F.col("n_term") <= most)))
    mutual = F.log(F.col("n_both") * float(n_all) / (F.col("n_term") * F.col("n_value")))
    telling = (both.groupBy("case", "n_value", "term", "n_term").agg(F.count("*").alias("n_both"))
               .where(mutual >= (min_disclosure - 1e-9) * own).select("case", "n_value", "term"))
    marked = both.join(telling, ["case", "n_value", "term"]).select("text_key", "term").distinct()
    return (places.join(marked, ["text_key", "term"]).groupBy("text_key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("terms")))


#: Rows of one text are dealt over so many groups when they meet its terms.
_DEALT = 32


def find_personal_data(docs: DataFrame, min_disclosure: float = 0.95) -> DataFrame:
    """``doc_id, found, terms``: pattern spans and revealing terms of each whole text.

    Null texts are empty and have none; repeated rows each get their row.  A term that
    overlaps a pattern span is covered by it and not listed.  What a term reveals is
    measured against the whole table, so a table with a single text has no terms.
    """
    found = settled(find_patterns(docs))
    none = F.array().cast(_TERMS)
    # Many copies of one text must not meet in one task.
    marked = (revealing_terms(docs, found, min_disclosure)
              .select("text_key", "terms", F.explode(F.sequence(F.lit(0), F.lit(_DEALT - 1))).alias("part")))
    some = (found.where("text_key is not null").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_DEALT)).cast("int"))
            .join(marked, ["text_key", "part"], "left"))
    return found.where("text_key is null").select("doc_id", "found", none.alias("terms")).unionByName(
        some.select("doc_id", "found", F.filter(F.coalesce("terms", none), lambda term: ~F.exists(
            "found", lambda hit: (hit["start"] < term["end"]) & (term["start"] < hit["end"]))).alias("terms")))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with ``[kind]`` in place of each value and ``[term]`` of each term.

    Where spans of several kinds overlap, the one that starts first is replaced and
    the others lose what it covers.  Rows that share an id and text are changed alike.
    """
    found = find_personal_data(docs.select(F.struct("doc_id", F.md5("text").alias("key")).alias("doc_id"), "text"))
    spans = F.sort_array(F.concat(
        F.transform("found", lambda hit: F.struct(hit["start"].alias("start"), hit["end"].alias("end"), hit["kind"].alias("kind"))),
        F.transform("terms", lambda term: F.struct(term["start"].alias("start"), term["end"].alias("end"), F.lit("term").alias("kind")))))
    edits = (found.select("doc_id", spans.alias("_spans")).where(F.size("_spans") > 0)
             .groupBy(F.col("doc_id").alias("_edit_id")).agg(F.first("_spans").alias("_spans")))

    def replace(acc, span):
        gap = F.substring("text", acc["at"] + 1, span["start"] - acc["at"])
        new = F.struct(span["end"].alias("at"), F.concat(acc["parts"], F.array(
            F.concat(gap, F.lit("["), span["kind"], F.lit("]")))).alias("parts"))
        return F.when(span["start"] >= acc["at"], new).otherwise(
            F.struct(F.greatest(acc["at"], span["end"]).alias("at"), acc["parts"].alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("_spans", start, replace, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    key = F.struct("doc_id", F.md5("text").alias("key"))
    return (docs.join(edits, key.eqNullSafe(F.col("_edit_id")), "left")
            .select(*[F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean).alias("text")
                      if name == "text" else docs[name] for name in docs.columns]))
