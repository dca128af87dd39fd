"""Streaming jobs fed a ledger split into files, stopped and restarted from
their checkpoint, must end where the batch computation ends."""

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from seamline.operators import stock
from seamline.plans import streaming as jobs
from seamline.sources.tables import read_table
from tests.compare import data_root


def _split(table, dest, parts):
    """Write the table as ``parts`` files in id order; the last file repeats
    the first 50 rows, as a repeated delivery across batches."""
    t = pq.read_table(os.path.join(data_root("odd"), f"{table}.parquet")).sort_by("id")
    n = t.num_rows
    files = []
    for k in range(parts):
        part = t.slice(k * n // parts, (k + 1) * n // parts - k * n // parts)
        if k == parts - 1:
            part = pa.concat_tables([part, t.slice(0, 50)])
        path = os.path.join(dest, f"{table}-{k:02d}.parquet")
        pq.write_table(part, path)
        files.append(path)
    return files


def _restart_run(spark, scratch, table, job, **extra):
    staging, live = os.path.join(scratch, "staging"), os.path.join(scratch, "live")
    parts = os.path.join(live, f"{table}.parquet")
    os.makedirs(staging)
    os.makedirs(parts)
    files = _split(table, staging, 4)
    out = os.path.join(scratch, "out")
    shutil.copy(files[0], os.path.join(live, f"{table}_archive.parquet"))  # beside the table, not part of it
    for f in files[:2]:
        shutil.copy(f, parts)
    job(spark, live, out, max_files_per_trigger=1, **extra).collect()
    for f in files[2:]:
        shutil.copy(f, parts)
    return job(spark, live, out, max_files_per_trigger=1, **extra)


def test_ledger_ingest_restart_keeps_each_id_once(spark, scratch):
    got = _restart_run(spark, scratch, "inventory", jobs.inventory_ledger_ingest)
    want = read_table(spark, data_root("odd"), "inventory").dropDuplicates(["id"])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_balance_stream_restart_matches_batch(spark, scratch):
    # Compacting after every batch run makes the second run read a snapshot.
    got = {r["fabric_type"]: r["balance"] for r in
           _restart_run(spark, scratch, "inventory", jobs.stock_balance_stream, compact_every=1).collect()}
    inv = read_table(spark, data_root("odd"), "inventory")
    want = {r["fabric_type"]: r["balance"] for r in stock.balances(inv).where("fabric_type IS NOT NULL").collect()}
    assert got == want


def test_daily_spend_stream_restart_matches_batch(spark, scratch):
    from seamline.operators import finance

    got = {r["day"]: r["spend"] for r in _restart_run(spark, scratch, "purchases", jobs.daily_spend_stream).collect()}
    want = {r["day"]: r["spend"] for r in finance.daily_spend(read_table(spark, data_root("odd"), "purchases")).collect()}
    assert got == want


def test_assignment_load_stream(spark, scratch):
    got = {r["tailor_id"]: (r["open_assignments"], r["open_pieces"]) for r in
           _restart_run(spark, scratch, "assignments", jobs.assignment_load_stream).collect()}
    a = pd.read_parquet(os.path.join(data_root("odd"), "assignments.parquet"))
    a = pd.concat([a, a.sort_values("id").head(50)])   # the repeated first rows count again
    open_ = a[(a.status == "assigned") & a.tailor_id.notna()]
    want = {int(k): (len(g), int(g.amount_assigned.fillna(0).sum())) for k, g in open_.groupby("tailor_id")}
    assert got == want


def test_daily_spend_stream_ignores_session_time_zone(spark, scratch):
    """The ledger's times carry no zone, so the days must not move when the
    session's zone does."""
    from seamline.operators import finance

    root = data_root("sf0.001")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {r["day"]: r["spend"] for r in jobs.daily_spend_stream(spark, root, os.path.join(scratch, "tz")).collect()}
        want = {r["day"]: r["spend"] for r in finance.daily_spend(read_table(spark, root, "purchases")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want


def test_daily_spend_counts_lines_up_to_60_days_late(spark, scratch):
    """Lines that arrive in a later batch, made up for the test: 59 and 60 days
    late, one of them delivered twice."""
    from decimal import Decimal

    from seamline.schemas import PURCHASES

    def deliver(*lines):
        rows = [tuple({"id": i, "price": Decimal(1), "date": pd.Timestamp(day).to_pydatetime()}.get(f.name) for f in PURCHASES.fields)
                for i, day in lines]
        spark.createDataFrame(rows, PURCHASES).coalesce(1).write.mode("append").parquet(f"{scratch}/purchases.parquet")
        return jobs.daily_spend_stream(spark, scratch, os.path.join(scratch, "out"))

    deliver((1, "2025-06-30"))
    deliver((2, "2025-06-30"))
    got = {str(r["day"]): int(r["spend"]) for r in
           deliver((3, "2025-05-02"), (4, "2025-05-01"), (4, "2025-05-01")).collect()}
    assert got == {"2025-06-30": 2, "2025-05-02": 1, "2025-05-01": 1}
