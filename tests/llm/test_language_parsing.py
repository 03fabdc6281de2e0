"""Phrase counts of the language model against a plain greedy parse."""

import random

import numpy as np

from spendlake.llm import language


def plain_count(text: str, learned: str) -> int:
    """Fewest phrases of ``text`` that occur in ``learned``; a symbol that never does is a phrase by itself."""
    phrases = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in learned:
            end += 1
        phrases, at = phrases + 1, end
    return phrases


def as_symbols(text: str, model) -> str:
    return "".join(chr(65 + s) for s in language._symbols(text, model.symbol_of))


def test_counts_equal_a_plain_parse():
    # Made-up words: "xx" learns long runs of one letter, so its readings of a segment meet late.
    rng = random.Random(5)
    words = {"aa": ["lorem", "dolor", "amet", "sit"], "bb": ["quick", "brown", "fox", "jumps"], "xx": ["z" * 900, "zy"]}
    labelled = [(lang, " ".join(rng.choices(some, k=80 if lang != "xx" else 4))) for lang, some in words.items()]
    model = language.train(labelled)
    learned = [as_symbols(text, model) for _, text in labelled]
    every = sum(words.values(), []) + ["жук", "ж", "été", "7", "zzz"]
    texts = [" ".join(rng.choices(every, k=k)) for k in (1, 2, 5, 40, 200, 700)] + ["", "жж", "ж lorem", "z" * 5000, "l" * 600]
    counts, symbols, _ = language.phrase_counts(texts, model)
    for text, found, size in zip(texts, counts, symbols):
        read = as_symbols(text + "\n", model).removeprefix("A")  # symbol 0 separates words
        assert size == len(read)
        np.testing.assert_array_equal(found, [plain_count(read, one) for one in learned])


def test_letters_that_were_never_learned_do_not_favour_a_language():
    model = language.train([("aa", "lorem ipsum dolor sit amet " * 9), ("bb", "lorem ipsum dolor sit àmet " * 9)])
    assert language.identify(["sit àmet dolor", None, "12"], model)["lang_pred"].tolist() == ["bb", "und", "und"]
