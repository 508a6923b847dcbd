"""Readers, views and the catalog sink."""

from __future__ import annotations

import os
import uuid

import pytest

from farelens.operators import enrichment
from farelens.sources import readers, sinks
from farelens.sources.readers import read_weather


def test_latin1_weather_sheet_round_trip(spark, sf001, scratch_dir):
    """The weather sheet written as a Latin-1 CSV reads back, with inferred
    types, to the same cleaned weather as the Parquet table."""
    weather = read_weather(spark, sf001)
    path = os.path.join(scratch_dir, "weather_csv")
    (
        weather.coalesce(1)
        .write.option("header", "true")
        .option("encoding", "ISO-8859-1")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    raw = open(os.path.join(path, [f for f in os.listdir(path) if f.endswith(".csv")][0]), "rb").read()
    assert b"0.42\xca" in raw  # one byte per character, as Latin-1 stores it
    back = readers.scan_csv_encoded(spark, path)
    assert dict(back.dtypes)["obs_date"] == "date"
    assert dict(back.dtypes)["Precipitation"] == "string"
    want = {r.obs_date: (r.Precipitation, r.Weather_Type) for r in enrichment.clean_weather(weather).collect()}
    got = {r.obs_date: (r.Precipitation, r.Weather_Type) for r in enrichment.clean_weather(back).collect()}
    assert set(got) == set(want)
    # U+202F has no Latin-1 byte, so a sheet stored in Latin-1 cannot hold it;
    # compare the days whose text survives the charset.
    storable = {
        r.obs_date
        for r in weather.collect()
        if all(ord(ch) < 256 for ch in (r.Precipitation or "") + (r.station or ""))
    }
    assert len(storable) >= len(want) - 1
    assert {d: got[d] for d in storable} == {d: want[d] for d in storable}


def test_csv_with_schema_and_generic_format(spark, scratch_dir):
    rows = [(1, "Manhattan", "Zone A"), (2, None, "Zone B")]
    df = readers.inline_table(spark, rows, "LocationID int, Borough string, Zone string")
    path = os.path.join(scratch_dir, "zones_csv")
    df.write.option("header", "true").csv(path)
    typed = readers.scan_csv(spark, path, schema="LocationID int, Borough string, Zone string")
    assert sorted(typed.collect()) == sorted(df.collect())
    via_format = readers.scan_format(spark, path, "csv", header="true", inferSchema="true")
    assert dict(via_format.dtypes)["LocationID"] == "int"
    parquet_path = os.path.join(scratch_dir, "zones_parquet")
    df.write.parquet(parquet_path)
    # CSV options do not apply to Parquet and are ignored.
    same = readers.scan_format(spark, parquet_path, "parquet", header="false", inferSchema="false", sep=",")
    assert sorted(same.collect()) == sorted(df.collect())
    assert sorted(readers.scan_parquet(spark, parquet_path).collect()) == sorted(df.collect())


def test_sql_view_and_catalog_table(spark, scratch_dir):
    df = readers.inline_table(spark, [(1, 2.5), (2, None)], "k int, v double")
    name = f"view_{uuid.uuid4().hex[:8]}"
    assert sorted(readers.sql_view(df, name).collect()) == sorted(df.collect())
    assert readers.sql_view(df, name, f"SELECT count(*) AS n FROM `{name}`").first().n == 2
    table = f"tbl_{uuid.uuid4().hex[:8]}"
    saved = sinks.save_table(df, table, path=os.path.join(scratch_dir, table))
    assert sorted(saved.collect()) == sorted(df.collect())
    with pytest.raises(Exception, match="(?i)already exists"):
        sinks.save_table(df, table, path=os.path.join(scratch_dir, table + "_2"))


def test_write_new_refuses_an_existing_folder(spark, scratch_dir):
    df = readers.inline_table(spark, [(1,)], "k int")
    path = os.path.join(scratch_dir, "once")
    sinks.write_new(df, path)
    with pytest.raises(Exception, match="(?i)already exists"):
        sinks.write_new(df, path)
    assert spark.read.parquet(path).count() == 1
