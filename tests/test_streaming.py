"""Streams over arriving trip files: a stopped stream resumes without losing
or double counting, late files are counted, and the result equals the batch
job over all files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from farelens.plans import audits, streams, zone_hours
from farelens.sources.readers import read_trips
from tests.compare import assert_same_rows, spark_rows


def _stage_files(src_dir: str, stage_dir: str, parts: int = 4) -> list[str]:
    """Cut the trip table into ``parts`` files, latest pickups first, so that
    later files carry earlier pickups."""
    table = pq.read_table(os.path.join(src_dir, "trips.parquet"))
    order = table.sort_by([("tpep_pickup_datetime", "descending")])
    n = order.num_rows
    paths = []
    for i in range(parts):
        chunk = order.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(stage_dir, f"trips-part-{i}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    # The dimension tables sit beside the trip files, as in the data folder.
    for name in ("zones",):
        pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")), os.path.join(stage_dir, f"{name}.parquet"))
    return paths


def test_zone_hour_stream_resumes_and_equals_batch(spark, odd, scratch_dir):
    stage = os.path.join(scratch_dir, "staged")
    source = os.path.join(scratch_dir, "source")
    os.makedirs(stage)
    os.makedirs(source)
    parts = _stage_files(odd, stage)
    out = os.path.join(scratch_dir, "out")

    os.link(parts[0], os.path.join(source, os.path.basename(parts[0])))
    os.link(parts[1], os.path.join(source, os.path.basename(parts[1])))
    first = streams.zone_hour_stats_stream(spark, source, output_dir=out, max_files_per_trigger=1)
    assert first.count() > 0

    # Two more files arrive; the restarted query processes only those.
    for p in parts[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    final = streams.zone_hour_stats_stream(spark, source, output_dir=out)
    batch = zone_hours.zone_hour_stats(spark, odd)
    assert_same_rows(spark_rows(final), spark_rows(batch), rel=1e-9)

    # A run that finds no new file leaves the result as it was.
    idle = streams.zone_hour_stats_stream(spark, source, output_dir=out)
    assert_same_rows(spark_rows(idle), spark_rows(batch), rel=1e-9)


def test_audit_and_borough_streams_resume(spark, odd, scratch_dir):
    stage = os.path.join(scratch_dir, "staged")
    source = os.path.join(scratch_dir, "source")
    os.makedirs(stage)
    os.makedirs(source)
    parts = _stage_files(odd, stage, parts=3)
    os.link(os.path.join(stage, "zones.parquet"), os.path.join(source, "zones.parquet"))
    os.link(parts[0], os.path.join(source, os.path.basename(parts[0])))
    audit_out = os.path.join(scratch_dir, "audit")
    borough_out = os.path.join(scratch_dir, "borough")
    streams.trip_amount_audit_stream(spark, source, output_dir=audit_out)
    streams.borough_pickups_stream(spark, source, output_dir=borough_out)
    for p in parts[1:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    audit = streams.trip_amount_audit_stream(spark, source, output_dir=audit_out).first()
    batch = audits.trip_amount_audit(spark, odd).first()
    assert all(audit[k] == batch[k] for k in audit.asDict())
    boroughs = streams.borough_pickups_stream(spark, source, output_dir=borough_out)
    assert sum(r.Pickup_Count for r in boroughs.collect()) == read_trips(spark, odd).count()
    assert_same_rows(spark_rows(boroughs), spark_rows(zone_hours.borough_pickups(spark, odd)))


def test_stream_starts_on_an_empty_folder_with_a_schema(spark, odd, scratch_dir):
    stage = os.path.join(scratch_dir, "staged")
    source = os.path.join(scratch_dir, "source")
    os.makedirs(stage)
    os.makedirs(source)
    parts = _stage_files(odd, stage, parts=2)
    schema = read_trips(spark, odd).schema
    out = os.path.join(scratch_dir, "audit")
    empty = streams.trip_amount_audit_stream(spark, source, output_dir=out, schema=schema)
    assert empty.count() == 0
    for p in parts:
        os.link(p, os.path.join(source, os.path.basename(p)))
    audit = streams.trip_amount_audit_stream(spark, source, output_dir=out, schema=schema).first()
    assert audit["trips_total"] == read_trips(spark, odd).count()
