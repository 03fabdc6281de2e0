"""Extraction from captured API responses, checked against a plain-Python page follower."""

import json
from collections import defaultdict

import pytest

from spendlake import jobs
from spendlake.schemas import EXPENSE_RECORD_FIELDS, MEMBER_RAW_FIELDS

from .compare import assert_same_rows


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def _parse(body):
    try:
        doc = json.loads(body, parse_float=lambda s: _Num(s), parse_int=lambda s: _Num(s))
    except (TypeError, ValueError):
        return None
    return doc.get("dados") if isinstance(doc, dict) else None


class _Num(str):
    """A JSON number kept as the text it was written with."""


def _field(rec, f):
    v = rec.get(f)
    if v is None:
        return None
    if isinstance(v, _Num):
        return str(v)
    return _text(v)


def follow(rows, max_pages=None):
    """Brute-force page following: {request_id: (outcome, [(pagina, records)], meta)}."""
    by_req = defaultdict(lambda: defaultdict(list))
    meta = {}
    for r in rows:
        by_req[r["request_id"]][r["pagina"]].append(r)
        meta[r["request_id"]] = r
    out = {}
    for rid, pages in by_req.items():
        read, outcome = [], "complete"
        p = 1
        while p in pages:
            atts = sorted(pages[p], key=lambda a: a["attempt"])
            ok = [a for a in atts if a["status"] == 200]
            if not ok:
                outcome = "failed"
                read.append((p, None, atts))
                break
            dados = _parse(ok[0]["body"])
            read.append((p, dados or [], atts))
            if not dados:
                break
            if max_pages is not None and p >= max_pages:
                outcome = "capped"
                break
            p += 1
        out[rid] = (outcome, read, meta[rid])
    return out


@pytest.fixture(scope="module")
def attempts(spark, raw_root):
    return [r.asDict() for r in jobs.RawTables(spark, raw_root).responses.collect()]


def test_expense_records_match_brute_force(spark, raw_root, attempts):
    expected = []
    for rid, (outcome, read, meta) in follow([a for a in attempts if a["endpoint"].endswith("/despesas")]).items():
        if outcome == "failed":
            continue
        for p, dados, _ in read:
            for i, rec in enumerate(dados):
                expected.append(
                    (rid, p, i, meta["member_id"], meta["ano"], meta["mes"], str(meta["member_id"]))
                    + tuple(_field(rec, f) for f in EXPENSE_RECORD_FIELDS)
                )
    got = jobs.extract_expense_responses(spark, raw_root).collect()
    assert_same_rows(got, expected)


def test_roster_records_match_brute_force(spark, raw_root, attempts):
    expected = []
    for rid, (outcome, read, _) in follow([a for a in attempts if a["endpoint"] == "/deputados"]).items():
        assert outcome != "failed"
        arrival = 0
        for p, dados, _ in read:
            for i, rec in enumerate(dados):
                expected.append((rid, p, i, arrival) + tuple(_field(rec, f) for f in MEMBER_RAW_FIELDS))
                arrival += 1
    got = jobs.extract_roster_responses(spark, raw_root).collect()
    assert_same_rows(got, expected)


def test_failed_fetches_and_retries(spark, raw_root, attempts):
    expected_failed = []
    for rid, (outcome, read, meta) in follow([a for a in attempts if a["endpoint"].endswith("/despesas")]).items():
        if outcome == "failed":
            p, _, atts = read[-1]
            expected_failed.append((rid, meta["member_id"], meta["ano"], meta["mes"], p, len(atts), atts[-1]["status"]))
    assert_same_rows(jobs.failed_member_fetches(spark, raw_root).collect(), expected_failed)

    by_page = defaultdict(list)
    for a in attempts:
        by_page[(a["request_id"], a["pagina"])].append(a)
    expected_pages = []
    for (rid, p), atts in by_page.items():
        atts.sort(key=lambda a: a["attempt"])
        wait = (atts[-1]["requested_at"] - atts[0]["requested_at"]).total_seconds()
        expected_pages.append(
            (rid, p, atts[0]["endpoint"], atts[0]["member_id"], len(atts), atts[0]["status"], atts[-1]["status"],
             any(a["status"] == 200 for a in atts), len(atts) > 1, wait)
        )
    assert_same_rows(jobs.page_retry_outcomes(spark, raw_root).collect(), expected_pages)


def test_bronze_array_roundtrip_matches_reference_sql(spark, duck, raw_root):
    from spendlake.sources.bronze import EXPENSE_ARRAY_ROUNDTRIP_SQL

    from .compare import assert_matches_sql

    assert_matches_sql(jobs.bronze_json_array_roundtrip(spark, raw_root), duck, EXPENSE_ARRAY_ROUNDTRIP_SQL)
