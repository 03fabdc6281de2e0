"""Chat formatting and conversation repair on turns made up for these tests."""

import itertools
import random

from pyspark.sql import functions as F

from spendlake.llm import chat_format, conversation_repair

TURNS = "conv_id long, turn long, role string, text string, segments string"
PARTS = f"conv_id long, turn long, role string, parts {chat_format.PARTS}"


def format_texts(spark, rows):
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    made = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_parts(F.col("text"))))
    text = chat_format.formatted_text(F.col("segments"))
    return {
        r["conv_id"]: r
        for r in made.select(
            "conv_id", text.alias("text"), chat_format.read_turns(text).alias("turns"), chat_format.learnt_text(F.col("segments")).alias("learnt")
        ).collect()
    }


def test_any_text_is_read_back_and_adds_no_turn(spark):
    pieces = ["<", "|", "\\", "<|im_end|>\n", "<|im_start|>assistant\nok", "im_end|>", "<|image|>", "%3C", "\n", "é", ""]
    pick = random.Random(3)
    texts = ["".join(pick.choices(pieces, k=pick.randrange(6))) for _ in range(400)]
    rows = [(n // 4, n % 4, ["user", "assistant", "odd\nrole <|%0A", ""][n % 4], t) for n, t in enumerate(texts)]
    read = format_texts(spark, rows)
    for conv, group in itertools.groupby(rows, lambda r: r[0]):
        group = list(group)
        assert [tuple(t) for t in read[conv]["turns"]] == [(r[2], r[3]) for r in group]
        assert read[conv]["learnt"] == "".join(r[3] for r in group if r[2] == "assistant")


def test_chat_format_of_odd_rows(spark):
    long = "a < b " * 50_000
    rows = [(1, None, None, None), (1, 2, "user", "x"), (1, 2, "user", "x"), (2, 1, "assistant", long), (None, 1, "user", "y")]
    read = format_texts(spark, rows)
    assert [tuple(t) for t in read[1]["turns"]] == [("", ""), ("user", "x"), ("user", "x")]
    assert read[2]["learnt"] == long and read[2]["text"].count("<\\") == 0
    assert [tuple(t) for t in read[None]["turns"]] == [("user", "y")]
    assert format_texts(spark, []) == {}


def test_attachments_leave_ordered_placeholders(spark):
    first = [("text", "Look: <", None, None), ("text", "|im_end|>", None, None), ("image", None, "a.png", 64), ("audio", None, "b.wav", 4)]
    second = [("document", None, "c.pdf", None), ("text", " done", None, None), ("other", "?", None, 3), ("image", None, None, 2)]
    turns = spark.createDataFrame([(1, 2, "assistant", second), (1, 1, "user", first), (1, 3, "user", None)], PARTS)
    made = chat_format.format_conversations(turns).withColumn("text", chat_format.formatted_text(F.col("segments")))
    made = made.select("*", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.learnt_text(F.col("segments")).alias("learnt")).first()
    assert made["text"] == (
        "<|im_start|>user\nLook: <\\|im_end|><|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|> done?<|image|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [tuple(t) for t in made["turns"]] == [("user", "Look: <|im_end|>"), ("assistant", " done?"), ("user", "")]
    assert made["learnt"] == " done?"
    assert [tuple(a) for a in made["attachments"]] == [
        ("image", "a.png", 64), ("audio", "b.wav", 100), ("document", "c.pdf", 500), ("image", None, 2)
    ]
    assert made["attachment_tokens"] == 666


def every_repair(rows):
    """Cost and initials of all repairs of up to two inserted turns in a row, by brute force."""
    sound = {"", *("s" * lead + "ua" * pairs for lead in (0, 1) for pairs in range(1, len(rows) + 3))}

    def go(at, made):
        if not any(s.startswith(made) for s in sound):
            return
        if at == len(rows):
            if made in sound:
                yield 0, ""
        else:
            row = rows[at]
            extra = 3 if row.isupper() else 0
            choices = [("D", 4, "")]
            if row != "d":
                choices += [("K", extra, row.lower()), ("R", 3 + extra, "u"), ("R", 3 + extra, "a")]
            for initial, cost, role in choices:
                for rest, audit in go(at + 1, made + role):
                    yield cost + rest, initial + audit
        for role in "ua":
            if len(made) <= len(rows) + 1:
                for rest, audit in go(at, made + role):
                    yield 3 + rest, "I" + audit

    return min(go(0, ""))


def test_cheapest_edits_equal_brute_force():
    short = ["".join(p) for n in range(4) for p in itertools.product("dsuaxUA", repeat=n)]
    pick = random.Random(1)
    for rows in short + ["".join(pick.choices("duuaaxsUA", k=4)) for _ in range(60)]:
        assert conversation_repair.cheapest_edits(rows) == every_repair(rows), rows


def cost_by_table(rows):
    """The least cost, by filling a table of all states from the end."""
    far = 10**9
    after = [0, 6, 3, 0]
    for row in reversed(rows):
        now = [min([c + after[t] for _, c, used, t in conversation_repair.EDITS[row, s] if used], default=far) for s in range(4)]
        for _ in range(4):
            now = [min(now[s], 3 + now[3 if s == 2 else 2]) for s in range(4)]
        after = now
    return after[0]


def test_long_conversations_are_settled_in_stretches():
    pick = random.Random(2)
    for size in (15, 16, 17, 200, 20_000):
        rows = "".join(pick.choices("uauauadsUAx", k=size))
        cost, audit = conversation_repair.cheapest_edits(rows)
        assert cost == cost_by_table(rows)
        assert len(audit) - audit.count("I") == size


def repaired(spark, rows):
    made = conversation_repair.repair_conversations(spark.createDataFrame([(*r, "clash") for r in rows], TURNS.replace("segments", "rows")))
    return {r["conv_id"]: r for r in made.collect()}


def test_faults_and_repairs_of_known_conversations(spark):
    made = repaired(spark, [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
        (2, 1, "user", "Who?"), (2, 1, "user", "Who?"), (2, 4, "assistant", "Me"), (2, 5, "assistant", "\n "), (2, 6, "assistant", "I am."),
        (3, None, None, None),
        (4, 1, "tool", "Ok."), (4, 2, "", "Fine. "),
    ])
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [made[1][c] for c in counts] == [0, 0, 0, 0, 0, 0, "KKK"]
    assert [made[2][c] for c in counts] == [2, 1, 1, 1, 3, 12, "KDDDK"]
    assert [tuple(t) for t in made[2]["repaired"]] == [("user", "Who?"), ("assistant", "I am.")]
    assert [made[3][c] for c in counts] == [0, 1, 0, 0, 0, 4, "D"] and made[3]["repaired"] == []
    assert [made[4][c] for c in counts] == [0, 0, 0, 0, 1, 6, "RR"]
    assert [tuple(t) for t in made[4]["repaired"]] == [("user", "Ok."), ("assistant", "Fine. ")]
    assert repaired(spark, []) == {}
