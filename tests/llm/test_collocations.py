"""Phrase collocations of texts made up for these tests, against plain counting."""

import random
import re
from collections import Counter

import pytest

from spendlake.llm import collocations

SCHEMA = "doc_id long, text string, lang string, words int, phrase string, a string, chunk string"


def plain(docs, best, least_count, longest, absorbed_percent=50):
    """The same phrases by counting every text in full."""
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        text, lang = re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    phrases = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least_count}
    absorbing = Counter()
    for (lang, words), a in phrases.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                absorbing[lang, words[i : i + size]] = max(absorbing[lang, words[i : i + size]], a)
    rows = []
    for (lang, words), a in phrases.items():
        if absorbing[lang, words] and 100 * absorbing[lang, words] >= absorbed_percent * a:
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((10**6 * a * a // (l * r), k) for k, (l, r) in enumerate(parts))
        rows.append((lang, -score, -a, " ".join(words).encode(), *parts[k]))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= best:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


def check(spark, docs, **how):
    rows = [(n, text, lang, 1, "x", "y", "z") for n, (text, lang) in enumerate(docs)]
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), **how)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain(docs, **how))


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_equals_plain_counting(spark, monkeypatch, longest):
    pick = random.Random(longest)
    vocabulary = ["a", "b", "New", "york", "city", "É", "étage", "\x85x", " ", "<|>", "of", "the"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "!"]
    docs = ["".join(pick.choice(vocabulary) + pick.choice(marks) for _ in range(pick.randrange(300))) for _ in range(60)]
    docs = [(text, pick.choice(["en", "fr", None])) for text in docs]
    copies = [docs[3]] * 40
    odd = [(None, "en"), ("", "fr"), (" .,\n", None), ("word", "de"), ("same " * 40_000, "en"), ("in und", "und")]
    check(spark, docs + copies + odd, best=30, least_count=10, longest=longest)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_do_not_depend_on_the_batches(spark, monkeypatch):
    texts = [("the old mill by the old river " * n, "en") for n in range(1, 30)]
    monkeypatch.setattr(collocations, "BATCH_BYTES", 100)
    check(spark, texts, best=50, least_count=2, longest=3)
