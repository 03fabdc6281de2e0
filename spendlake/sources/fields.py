"""Which fields the API really sends, against those that the lake expects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.schemas import EXPENSE_RECORD_FIELDS, MEMBER_RAW_FIELDS
from spendlake.sources.responses import EXPENSE_ENDPOINT_SUFFIX, OK, ROSTER_ENDPOINT

EXPECTED_FIELDS = {"deputados": MEMBER_RAW_FIELDS, "despesas": EXPENSE_RECORD_FIELDS}


def response_field_profile(responses: DataFrame) -> DataFrame:
    """Per source and field, expected or sent: records, how many have it, its nulls and JSON types.

    Every record of a status-200 body counts, also in repeated pages. Bodies
    that are not JSON objects have no records. An expected field that never
    comes has ``present`` 0. Types are counted per field before the shuffle.
    """
    source = F.when(F.col("endpoint") == ROSTER_ENDPOINT, "deputados").when(
        F.col("endpoint").endswith(EXPENSE_ENDPOINT_SUFFIX), "despesas"
    )
    records = F.try_variant_get(F.try_parse_json("body"), "$.dados", "array<variant>")
    sent = (
        responses.where((F.col("status") == OK) & source.isNotNull())
        .select(source.alias("source"), F.explode(records).alias("_record"))
        .select("source", F.try_variant_get("_record", "$", "map<string,variant>").alias("_fields"))
        .where(F.col("_fields").isNotNull())
    )
    kind = F.split_part(F.schema_of_variant("_value"), F.lit("<"), F.lit(1))
    json_type = (
        F.when(F.col("_value").isNull() | (kind == "VOID"), "null")
        .when(kind == "ARRAY", "array")
        .when(kind == "OBJECT", "object")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "STRING", "string")
        .otherwise("number")
    )
    fields = sent.select("source", F.explode("_fields").alias("field", "_value")).groupBy(
        "source", "field", json_type.alias("_type")
    ).agg(F.count(F.lit(1)).alias("_n"))
    spark = responses.sparkSession
    expected = spark.createDataFrame([(s, f) for s, names in EXPECTED_FIELDS.items() for f in names], "source string, field string")
    totals = sent.groupBy("source").agg(F.count(F.lit(1)).alias("records"))
    known = F.col("_type") != "null"
    profile = (
        fields.withColumn("_expected", F.lit(False))
        .unionByName(expected.withColumn("_expected", F.lit(True)), allowMissingColumns=True)
        .groupBy("source", "field")
        .agg(
            F.max("_expected").alias("expected"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("present"),
            F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).alias("nulls"),
            F.array_sort(F.collect_set(F.when(known, F.col("_type")))).alias("types"),
        )
    )
    return profile.join(totals, "source", "left").select(
        "source", "field", "expected", F.coalesce("records", F.lit(0)).alias("records"), "present", "nulls", "types"
    )
