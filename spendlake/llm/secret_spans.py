"""Secrets in text: known patterns, and random strings told apart by Markov models.

Three kinds follow fixed patterns: values assigned to a password-like name
(``assign``), cloud access keys (``access``) and long hexadecimal strings
(``hex``). A fourth kind, ``random``, catches keys of any other make. Two
Markov models of character pairs, one of random strings and one of ordinary
identifiers, score every long token; it is reported where the log-likelihood
ratio says random with the odds that ``LOG_ODDS`` asks for.

Everything runs as DataFrame expressions: a pattern's matches and the gaps
between them give each match's place by a running sum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
LOG_ODDS = math.log(1e6)  # secrets are rare, so a token must be a million times likelier as random


def _compounds(words: Column) -> Column:
    """Ordinary strings of several words, as in paths, links and names in source code; each three words give one."""
    starts = F.filter(F.sequence(F.lit(0), F.size(words)), lambda at: (at % 3 == 0) & (at + 2 < F.size(words)))

    def spelled(at: Column) -> Column:
        one, two, three = (F.get(words, at + n) for n in range(3))
        date = F.concat(F.lit("/20"), F.lpad((at % 30).cast("string"), 2, "0"), F.lit("/"), F.lpad((at % 12 + 1).cast("string"), 2, "0"), F.lit("/"))
        ways = F.array(
            F.concat_ws("/", one, two, three),
            F.concat(date, F.concat_ws("-", one, two, three)),
            F.concat(F.lower(one), F.initcap(two), F.initcap(three)),
            F.concat(F.initcap(one), F.initcap(two), F.initcap(three)),
            F.concat_ws("_", one, two, three),
            F.upper(F.concat_ws("_", one, two, three)),
        )
        return F.get(ways, (at / 3).cast("int") % 6)

    return F.transform(starts, spelled)


def labelled_strings(docs: DataFrame, rows: int = 2000) -> DataFrame:
    """Samples (string, is_random) to learn from: ordinary strings of the corpus and random ones.

    The ordinary ones are words of ``rows`` documents picked by hash, alone and
    put together as paths, links and names in source code are. The random
    strings are digests of the same documents' ids in the three usual
    spellings: hexadecimal, base 64 and capitals with digits.
    """
    picked = docs.select("doc_id", F.xxhash64("doc_id").alias("order")).orderBy("order", "doc_id").limit(rows)
    texts = docs.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id").select("doc_id", "text")
    plain = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), f"{HEX}|{ACCESS}", " ")
    long = F.regexp_extract_all(plain, F.lit("[A-Za-z][A-Za-z0-9_-]{5,}"), F.lit(0))
    short = F.regexp_extract_all(plain, F.lit("[A-Za-z]{2,15}"), F.lit(0))
    found = texts.select(long.alias("long"), short.alias("short"))
    words = found.select(F.explode(F.concat("long", _compounds(F.col("short")))).alias("string"))
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    spelled = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.translate(F.base64(F.unhex(digest)), "+/=", "")))
    return words.select("string", F.lit(False).alias("is_random")).union(
        picked.select(F.explode(spelled).alias("string"), F.lit(True))
    )


def learn_pair_weights(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every next character given the one before.

    ``samples`` has string and is_random. The list holds the pairs of
    ``ALPHABET`` in order; counts start from one, so an unseen pair weighs little.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("string") - 1)).alias("at")
    pairs = (
        samples.where(F.length("string") > 1)
        .select("string", "is_random", at)
        .groupBy("is_random", F.expr("substring(string, at, 2)").alias("pair"))
        .count()
    )
    # At most two rows for each pair of characters of the alphabet.
    counts = {
        (r["is_random"], r["pair"]): r["count"]
        for r in pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/=_-]{2}$")).collect()
    }
    weights = []
    for first in ALPHABET:
        row = {k: [counts.get((k, first + second), 0) + 1 for second in ALPHABET] for k in (True, False)}
        totals = {k: sum(v) for k, v in row.items()}
        weights += [math.log(r / totals[True]) - math.log(o / totals[False]) for r, o in zip(row[True], row[False])]
    return weights


def random_score(token: Column, weights: list[float]) -> Column:
    """Log-likelihood ratio of a token: above zero it looks random, below zero ordinary."""
    table = F.lit([float(w) for w in weights])
    number = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.aggregate(
        number,
        F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
        lambda acc, n: F.struct(
            n.alias("last"),
            (acc["sum"] + F.when((acc["last"] > 0) & (n > 0), F.element_at(table, (acc["last"] - 1) * len(ALPHABET) + n)).otherwise(0.0)).alias("sum"),
        ),
        lambda acc: acc["sum"],
    )


def _found(text: Column, kind: int, pattern: str, value_group: int = 0) -> Column:
    """Matches of a pattern with the characters between them: (kind, gap, match, value)."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.transform(
        F.arrays_zip(whole.alias("match"), gaps.alias("gap"), value.alias("value")),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].alias("gap"), m["match"].alias("match"), m["value"].alias("value")),
    )
    none = F.array().cast("array<struct<kind:int,gap:int,match:string,value:string>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["match"].isNotNull())).otherwise(none)


def secret_spans(docs: DataFrame, weights: list[float]) -> DataFrame:
    """(doc_id, text_hash, spans) for each different document that holds a secret.

    spans is an array of (start, kind, end, match) in order, where kind
    numbers ``KINDS`` and places count code points, the end excluded. Spans of
    different kinds may overlap. text_hash tells rows apart that share a doc_id.
    """
    text = F.col("text")
    found = F.concat(_found(text, 0, ASSIGN, 2), _found(text, 1, ACCESS), _found(text, 2, HEX), _found(text, 3, TOKEN))
    matches = (
        docs.where(text.isNotNull())
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(found).alias("at", "m"))
        .select("doc_id", "text_hash", "at", "m.*")
        .distinct()
    )
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("at")
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
    is_secret = (
        F.when(F.col("kind") == 0, F.length("value") >= 8)
        .when(F.col("kind") == 3, random_score(F.col("match"), weights) >= LOG_ODDS)
        .otherwise(True)
    )
    span = F.struct((F.col("end") - F.length("match")).alias("start"), "kind", "end", "match")
    return (
        placed.where(is_secret).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _with_spans(docs: DataFrame, weights: list[float]) -> DataFrame:
    """The documents with a column _spans, null where nothing was found."""
    spans = secret_spans(docs, weights).toDF("_doc_id", "_text_hash", "_spans")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    return docs.join(spans, same, "left").drop("_doc_id", "_text_hash")


def span_digests(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Per document: matches of each fixed pattern, their digest, and all spans as text.

    Null and empty texts hold nothing. Rows that repeat a doc_id are all returned.
    """
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.lit(list(KINDS)), s["kind"] + 1), s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long")
    found = _with_spans(docs.select("doc_id", "text"), weights)
    none = F.array().cast(found.schema["_spans"].dataType)
    return found.withColumn("_spans", F.coalesce("_spans", none)).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(written(F.filter("_spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("_spans")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, weights: list[float], mask: str = "[secret]") -> DataFrame:
    """The documents with every secret span in their text replaced by ``mask``; all rows and columns stay.

    Spans that overlap are masked as one, so no part of either stays readable.
    """
    text = F.col("text")

    def masked(done: Column, span: Column) -> Column:
        start, end = span["start"].cast("int"), span["end"].cast("int")
        between = F.substring(text, done["at"] + 1, start - done["at"])
        apart = start >= done["at"]
        return F.struct(
            F.when(apart, F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], end).alias("at"),
        )

    nothing = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    cleaned = F.when(F.col("_spans").isNotNull(), F.aggregate("_spans", nothing, masked, rest)).otherwise(text)
    return _with_spans(docs, weights).withColumn("text", cleaned).select(docs.columns)
