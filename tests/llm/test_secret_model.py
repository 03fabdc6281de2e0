"""The trained secret models on strings they have not seen, and benchmark items too short to prove a copy.

All keys, paths and names below are made up for these tests.
"""

import random
import string

from pyspark.sql import functions as F

from spendlake.llm import decontaminate, secret_spans
from spendlake.llm.storage import documents

ORDINARY = [
    "src/main/java/com/example/service", "getUserAccountBalanceFromDatabase", "/2026/03/15/local-council-approves-budget",
    "node_modules/react-dom/server/index", "customer_account_balance_total_amount", "AbstractConfigurationPropertiesFactoryBean",
    "MAXIMUM_CONNECTION_TIMEOUT_SECONDS", "articles-about-gardens-and-rivers",
]


def test_random_keys_are_told_from_paths_and_names(spark, raw_root):
    docs = documents(spark, raw_root)
    weights = secret_spans.learn_pair_weights(secret_spans.labelled_strings(docs))
    pick = random.Random(5)
    alphabets = [string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/"]
    keys = ["".join(pick.choices(alphabet, k=size)) for alphabet in alphabets for size in (24, 32, 44) for _ in range(60)]
    rows = spark.createDataFrame([(s, True) for s in keys] + [(s, False) for s in ORDINARY], "s string, key boolean")
    found = rows.withColumn("secret", secret_spans.random_score(F.col("s"), weights) >= secret_spans.LOG_ODDS).collect()
    assert [r["s"] for r in found if r["secret"] and not r["key"]] == []
    assert sum(r["secret"] for r in found if r["key"]) >= 0.99 * len(keys)


def test_a_short_benchmark_item_takes_no_document(spark):
    docs = spark.createDataFrame([(1, "the river is wide"), (2, "who built the old stone bridge here"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "river"), (2, "Who built the old stone bridge?")], "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.find_leaks(docs, benchmark).collect()} == {1, 2}
    assert {r["doc_id"] for r in decontaminate.without_leaks(docs, benchmark).collect()} == {1, 3}


def test_overlapping_secrets_are_masked_as_one(spark):
    key, digits = "AKIAQWERTYUIOP", "0123456789abcdef0123456789abcdef"
    texts = [f"é {key}{digits} end", f"{digits}", f"{digits}-a-{digits} ", "nothing here", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = [-1.0] * (len(secret_spans.learn_pair_weights(secret_spans.labelled_strings(docs))))
    found = [r["text"] for r in secret_spans.redact_secrets(docs, weights).orderBy("doc_id").collect()]
    assert found == ["é [secret] end", "[secret]", "[secret]-a-[secret] ", "nothing here", "", None]
