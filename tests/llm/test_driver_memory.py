"""Tables that grow with the corpus stay on the executors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.llm import simhash, tables


@pytest.fixture
def plan(capsys):
    def text(rows) -> str:
        rows.explain()
        return capsys.readouterr().out

    return text


def test_links_of_fingerprints_are_never_broadcast(spark, plan, monkeypatch):
    plans = []
    monkeypatch.setattr(simhash, "cut_lineage", lambda rows: plans.append(plan(rows)) or rows)
    links = simhash.similar_links(spark.range(9).select(F.xxhash64("id").alias("fingerprint")))
    plans.append(plan(links))
    assert "SortMergeJoin" in plans[0]
    assert not any("BroadcastHashJoin" in p for p in plans)


def test_groups_are_never_broadcast(spark, plan):
    rows = spark.range(9).withColumnRenamed("id", "key")
    joined = plan(tables.join_hot_keys(rows, rows.distinct(), "key"))
    assert "SortMergeJoin" in joined and "BroadcastHashJoin" not in joined


def test_names_of_kept_documents_are_never_broadcast(spark, plan):
    docs = spark.range(9).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    named = docs.select("doc_id", F.xxhash64("text").alias("key"))
    kept = tables.rows_named(docs, "doc_id", "text", F.xxhash64("text"), named)
    assert "BroadcastHashJoin" not in plan(kept)
    assert kept.count() == 9
