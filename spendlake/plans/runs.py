"""Whole extraction runs: how each member of a run ended, and resuming what stopped.

A run lists the roster, then asks for the expenses of one period for every
member on it. A request is read from page 1 upward. It ends ``fetched`` at
the first page without records, or ``failed`` at a page with three attempts
of which none is good; a request that stops before that is open. A good
attempt has status 200 and a JSON object as body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.casts import whole_number
from spendlake.session import is_missing_path
from spendlake.sources import responses as resp

MAX_ATTEMPTS = 3
ROSTER_MEMBER = 0
REQUEST = ["run_id", "request_id"]


def good_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.where((F.col("status") == resp.OK) & F.json_object_keys("body").isNotNull())


def request_ends(attempts: DataFrame) -> DataFrame:
    """One row per request: its state (null while open), the page that ended it and its records.

    Bodies are reduced to their number of records before anything is shuffled.
    """
    good = (F.col("status") == resp.OK) & F.json_object_keys("body").isNotNull()
    size = F.coalesce(F.json_array_length(F.get_json_object("body", "$.dados")), F.lit(0))
    slim = attempts.select(*REQUEST, "member_id", "ano_ref", "mes_ref", "pagina", "attempt", "response_id", F.when(good, size).alias("_n"))
    first = F.min(F.when(F.col("_n").isNotNull(), F.struct("attempt", "response_id", "_n")))
    pages = slim.groupBy(*REQUEST, "member_id", "ano_ref", "mes_ref", "pagina").agg(
        F.count(F.lit(1)).alias("_attempts"), first.getField("_n").alias("_n")
    )
    in_order = Window.partitionBy(*REQUEST).orderBy("pagina")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    state = F.when(F.col("_n") == 0, "fetched").when(F.col("_n").isNull() & (F.col("_attempts") >= MAX_ATTEMPTS), "failed")
    pages = pages.select(
        "*",
        state.alias("state"),
        F.row_number().over(in_order).alias("_place"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("records"),
    )
    stops = F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.col("pagina"))
    ends = pages.groupBy(*REQUEST, "member_id", "ano_ref", "mes_ref").agg(
        F.min_by(F.struct("state", "pagina", "_place", "records"), stops).alias("_end")
    )
    # A missing page leaves a request open: the pages behind it were never reached.
    ended = F.col("_end._place") == F.col("_end.pagina")
    state = F.when(ended, F.col("_end.state"))
    return ends.select(
        *REQUEST,
        "member_id",
        "ano_ref",
        "mes_ref",
        state.alias("state"),
        F.col("_end.pagina").alias("last_page"),
        F.when(state == "fetched", F.col("_end.records")).otherwise(0).alias("records"),
    )


def last_ended(requests: DataFrame) -> DataFrame:
    """Per run and member: number of requests, and the ended request with the greatest id (null if none)."""
    ended = F.when(F.col("state").isNotNull(), F.col("request_id"))
    last = requests.groupBy("run_id", "member_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max_by(F.struct("request_id", "ano_ref", "mes_ref", "state", "last_page", "records"), ended).alias("_last"),
    )
    return last.select("run_id", "member_id", "requests", "_last.*")


def roster_members(attempts: DataFrame, ended: DataFrame) -> DataFrame:
    """Distinct whole-number member ids of each run whose roster was fetched, with the run's period."""
    rosters = ended.where((F.col("member_id") == ROSTER_MEMBER) & (F.col("state") == "fetched"))
    pages = good_attempts(attempts.where(F.col("member_id") == ROSTER_MEMBER)).select(*REQUEST, "pagina", "attempt", "response_id", "body")
    pages = pages.join(rosters.select(*REQUEST, "ano_ref", "mes_ref", "last_page"), REQUEST).where(F.col("pagina") < F.col("last_page"))
    first = Window.partitionBy(*REQUEST, "pagina").orderBy("attempt", "response_id")
    pages = pages.withColumn("_place", F.row_number().over(first)).where(F.col("_place") == 1)
    record = F.explode(F.from_json("body", "dados array<struct<id: string>>").getField("dados"))
    ids = pages.select("run_id", "ano_ref", "mes_ref", record.alias("_record"))
    ids = ids.select("run_id", whole_number(F.col("_record.id")).alias("member_id"), "ano_ref", "mes_ref")
    return ids.where(F.col("member_id").isNotNull()).distinct()


def run_member_states(attempts: DataFrame, ended: DataFrame | None = None) -> DataFrame:
    """How each roster member of each run ended: ``fetched``, ``failed``, or ``pending`` (to be asked for again).

    ``ended`` is what ``last_ended`` gives for the attempts, where it is known already.
    """
    ended = last_ended(request_ends(attempts)) if ended is None else ended
    found = ended.where(F.col("member_id") != ROSTER_MEMBER).select("run_id", "member_id", "state", "requests", "records")
    return roster_members(attempts, ended).join(found, ["run_id", "member_id"], "left").select(
        "run_id",
        "member_id",
        "ano_ref",
        "mes_ref",
        F.coalesce("state", F.lit("pending")).alias("state"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def store_fetched_members(attempts: DataFrame, root: str) -> None:
    """Add the records of fetched members to the run store under ``root``, each member once.

    Members already stored are kept as they are, so a resumed run adds only
    what it fetched since. Open and failed requests store nothing.
    """
    spark = attempts.sparkSession
    ended = last_ended(request_ends(attempts)).where((F.col("member_id") != ROSTER_MEMBER) & (F.col("state") == "fetched"))
    try:
        stored = spark.read.parquet(root).select("run_id", "member_id").distinct()
        ended = ended.join(stored, ["run_id", "member_id"], "left_anti")
    except Exception as err:
        if not is_missing_path(err):
            raise
    pages = good_attempts(attempts).join(ended.select(*REQUEST, "last_page"), REQUEST).where(F.col("pagina") < F.col("last_page"))
    records = resp.expense_records(pages.withColumnsRenamed({"ano_ref": "ano", "mes_ref": "mes"}))
    runs = ended.select("run_id", "request_id")
    records.join(runs, "request_id").write.mode("append").partitionBy("ano_ref", "mes_ref").parquet(root)
