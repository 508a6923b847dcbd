"""Where jobs write: the shared folder, new run folders, stable folders and
reliable checkpoints."""

from __future__ import annotations

from farelens import runtime


def test_shared_dir_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    shared = runtime.shared_dir(spark)
    if configured:
        assert shared == configured.rstrip("/")
    assert shared


def test_run_dirs_are_new_and_stable_dirs_repeat(spark):
    a = runtime.run_dir(spark, "job")
    b = runtime.run_dir(spark, "job")
    assert a != b and a.startswith(runtime.shared_dir(spark))
    assert runtime.stable_dir(spark, "job", "/data/x") == runtime.stable_dir(spark, "job", "/data/x")
    assert runtime.stable_dir(spark, "job", "/data/x") != runtime.stable_dir(spark, "job", "/data/y")


def test_cut_lineage_materialises_a_reliable_checkpoint(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = runtime.cut_lineage(df)
    assert cut.count() == 100
    plan = cut._jdf.queryExecution().analyzed().toString()
    assert "Range" not in plan
    assert spark.sparkContext.getCheckpointDir()
