"""The filter audit against plain SQL, and on small made-up documents."""

from __future__ import annotations

import os

import duckdb
import pytest

from customer_value.llm.filter_audit import DOCUMENT_FILTER_AUDIT_SQL, audit_filters, document_filter_audit, later_copies
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_audit_equals_sql(spark, sf001, name):
    folder = os.path.join(os.path.dirname(sf001), name)
    if not os.path.isdir(folder):
        pytest.skip("no such table")
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"create view {table} as select * from read_parquet('{folder}/{table}.parquet')")
    assert_matches_sql(document_filter_audit(spark, folder), con, DOCUMENT_FILTER_AUDIT_SQL, ["part", "filter_order", "step"])


def test_copies_need_a_smaller_id_and_the_same_text(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "A"), (4, None), (5, None), (None, "a")], "doc_id long, text string")
    assert sorted(r.doc_id for r in later_copies(docs).collect()) == [2, 2]


def test_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame(
        [(1, long, "en", 0), (2, long, "en", 0), (3, None, None, 0), (4, "", None, 0), (4, "", None, 0), (None, "A | A", "en", 0)],
        "doc_id long, text string, lang string, failed int")
    labels = spark.createDataFrame([(2, 1, 0), (3, None, 1), (77, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in audit_filters(docs, labels).collect()}
    assert len(found) == 2 * 120 * 5
    last = found["en", "ABCDE", 5]
    assert (last.kept, last.removed, last.redundant, last.unique_fails, last.good_lost, last.shapley) == (1, 1, 0, 1, 1, 120)
    first = found["", "ABCDE", 1]
    assert (first.kept, first.removed, first.unique_fails, first.toxic_lost) == (0, 2, 1, 1)
    assert audit_filters(docs.limit(0), labels).count() == 0
