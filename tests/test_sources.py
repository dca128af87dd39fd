"""Readers, writers and imports: CSV and XLSX round trips on invented rows,
the table store, and the imports replayed in plain Python."""

import datetime as dt
import io
import os
import re
import zipfile
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest
from pyspark.sql import functions as F

from seamline import schemas
from seamline.plans import sources as jobs
from seamline.sources import ingest
from seamline.sources.roster_csv import load_roster_csv, read_roster_csv, write_roster_csv
from seamline.sources.tables import read_table
from seamline.sources.workbooks import load_order_workbooks, read_order_workbooks, workbook_bytes
from tests.compare import data_root
from tests.rows import roster


def test_roster_csv_round_trip_keeps_text(spark, scratch):
    # Names and addresses are made up for the test.
    rows = [dict(row_no=1, code="03.24", name=" Ani ", address='Jl. Mawar, "No" 5'),
            dict(row_no=2, code="Non Aktif", name="Dédé O'Neil", address="A,B,C", distance_km=None),
            dict(row_no=3, code="01.02", name="Ani", address="x\ny", speed_skirt=2.5)]
    src = roster(spark, rows)
    path = write_roster_csv(src, os.path.join(scratch, "roster"))
    got, rejects = read_roster_csv(spark, path)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, src.collect()))
    assert rejects.count() == 0


def test_roster_csv_rejects_untyped_lines(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    header = ",".join(f'"{c}"' for c in schemas.ROSTER.fieldNames())
    good = '"1","01.01","Ani","Jl","1.5","30","1","1","0","1","Semua","1","1","1","1","1","0","","","0","g"'
    bad = '"2","01.02","Budi","Jl","far","30","1","1","0","1","Semua","1","1","1","1","1","0","","","0","g"'
    with open(os.path.join(path, "roster.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, good, bad]) + "\n")
    rows, rejects = read_roster_csv(spark, path)
    assert [r["row_no"] for r in rows.collect()] == [1]
    rej = rejects.collect()
    assert len(rej) == 1 and rej[0]["line"] == 3 and "distance_km" in rej[0]["reason"]


def test_roster_columns_are_found_by_name(spark, scratch):
    src = roster(spark, [dict(row_no=1, name="Ani", age=30), dict(row_no=2, name="Budi", age=51)])
    path = os.path.join(scratch, "shuffled")
    order = schemas.ROSTER.fieldNames()[::-1]
    src.select(*order, F.lit("x").alias("extra")).write.option("header", "true").csv(path)
    out = os.path.join(scratch, "out")
    assert sorted(map(tuple, load_roster_csv(spark, path, out).collect())) == sorted(map(tuple, src.collect()))
    assert spark.read.parquet(os.path.join(out, "rejects.parquet")).isEmpty()
    short = os.path.join(scratch, "short")
    src.drop("age").write.option("header", "true").csv(short)
    with pytest.raises(ValueError, match="age"):
        read_roster_csv(spark, short)


def test_missing_roster_path_raises(spark, scratch):
    with pytest.raises(Exception):
        read_roster_csv(spark, os.path.join(scratch, "nothing-here"))[0].collect()


def test_workbooks_are_read_per_file(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    header = ["ITEM PROJECT", "INSTANSI", "TANGGAL PEMESANAN", "QTY", "HARGA", "REALISASI"]
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(workbook_bytes([(1, header), (2, ["Rok SD", "SD 1", "45000", "10", "Rp 1,000", "5"]),
                                 (4, ["Kaos & <b>", None, "01/02/2024", "2.5", "3", "4"])]))
    with open(os.path.join(folder, "b.xlsx"), "wb") as fh:
        fh.write(workbook_bytes([(1, header[::-1]), (2, ["9", "8", "7", "2024-01-01", "Cust", "Name"])]))
    got = {(r["source_file"], r["sheet_row"]): r for r in read_order_workbooks(spark, folder).collect()}
    assert sorted(got) == [("a.xlsx", 2), ("a.xlsx", 4), ("b.xlsx", 2)]
    assert got[("a.xlsx", 4)]["project_name"] == "Kaos & <b>" and got[("a.xlsx", 4)]["customer_name"] is None
    assert got[("b.xlsx", 2)]["project_name"] == "Name" and got[("b.xlsx", 2)]["realized"] == "9"


def test_damaged_workbooks_are_set_aside(spark, scratch):
    """Workbooks made up for the test: cut short, not a workbook, with broken XML or other columns."""
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    header = ["ITEM PROJECT", "INSTANSI", "TANGGAL PEMESANAN", "QTY", "HARGA", "REALISASI"]
    good = workbook_bytes([(1, header)] + [(n, [f"Order {n}", "C", None, "1", "2", "3"]) for n in range(2, 25_002)])
    for name, content in {
            "good": good, "short": good[:len(good) // 2], "text": b"not a workbook",
            "other": workbook_bytes([(1, ["A", "B"]), (2, ["1", "2"])]), "header": workbook_bytes([(1, header)]),
            "unnumbered": re_zipped(workbook_bytes([(1, header), (2, ["X"]), (3, ["Y", "Z"])]), r' r="[A-Z]*[0-9]+"', ""),
            "broken": re_zipped(workbook_bytes([(1, header), (2, ["X"]), (3, ["Y"])]), "</sheetData>", "<row")}.items():
        with open(os.path.join(folder, f"{name}.xlsx"), "wb") as fh:
            fh.write(content)
    rows, rejects = load_order_workbooks(spark, folder)
    counts = {r["source_file"]: r["count"] for r in rows.groupBy("source_file").count().collect()}
    assert counts == {"good.xlsx": 25_000, "unnumbered.xlsx": 2}
    assert {r["source_file"] for r in rejects.collect() if r["problem"]} == {
        f"{n}.xlsx" for n in ("short", "text", "other", "broken")}
    got = rows.where("source_file = 'unnumbered.xlsx'").orderBy("sheet_row").collect()
    assert [(r["sheet_row"], r["project_name"], r["customer_name"]) for r in got] == [(2, "X", None), (3, "Y", "Z")]


def re_zipped(workbook, pattern, text):
    """The workbook with its sheet's XML changed."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            part = old.read(name).decode()
            new.writestr(name, re.sub(pattern, text, part) if "sheet1" in name else part)
    return out.getvalue()


def test_store_round_trip_and_missing_table(spark, data_dir, scratch):
    out = os.path.join(scratch, "store")
    counts = {r["table"]: r["rows"] for r in jobs.store_tables(spark, data_root("odd"), out).collect()}
    for t in schemas.WORKING_TABLES:
        assert counts[t] == len(pd.read_parquet(os.path.join(data_root("odd"), f"{t}.parquet")))
        a = read_table(spark, data_root("odd"), t)
        b = read_table(spark, out, t)
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert counts["missing"] == 0
    assert read_table(spark, out, "missing", schemas.PROJECTS).columns == schemas.PROJECTS.fieldNames()


def _replay_seed(root):
    ro = pd.read_parquet(f"{root}/roster.parquet").sort_values("row_no")
    names = set(pd.read_parquet(f"{root}/tailors.parquet")["name"].where(lambda x: x.notna(), None))
    out = []
    for r in ro.itertuples():
        sp = None if r.specialty is None else r.specialty.lower()
        sp = "atasan/rok/celana" if sp == "hanya bisa mengerjakan rok, atasan dan celana" else sp
        if sp not in ("seragam", "semua", "atasan/rok/celana") or r.name in names:
            continue
        names.add(r.name)
        out.append(r.row_no)
    return out


def test_seed_matches_replay_and_is_idempotent(spark, scratch):
    root = data_root("odd")
    out = os.path.join(scratch, "seed")
    new = jobs.seed_tailors(spark, root, out)
    assert sorted(r["row_no"] for r in new.collect()) == _replay_seed(root)
    ids = [r["id"] for r in new.collect()]
    top = pd.read_parquet(f"{root}/tailors.parquet")["id"].max()
    assert len(set(ids)) == len(ids) and min(ids) > top
    again, _ = ingest.seed_tailors(read_table(spark, root, "roster"), read_table(spark, out, "tailors"))
    assert again.count() == 0


def _date(t):
    if t is None:
        return None
    t = t.strip()
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return dt.date.fromisoformat(t)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ].*", t):
            return dt.date.fromisoformat(t[:10])
        if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
            d, m, y = map(int, t.split("/"))
            return dt.date(y, m, d)
        if re.fullmatch(r"\d+", t):
            return dt.date(1899, 12, 30) + dt.timedelta(days=int(t))
    except ValueError:
        return None
    return None


def _num(t, money=False):
    if t is None:
        return None
    t = t.strip()
    if money:
        t = re.sub(r"^Rp\s*", "", t).replace(",", "")
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def _replay_import(root):
    sh = pd.read_parquet(f"{root}/order_sheets.parquet").drop_duplicates(["source_file", "sheet_row"])
    pr = pd.read_parquet(f"{root}/projects.parquet")
    known, out = set(zip(pr.project_name, pr.customer_name)), {}
    for r in sh.sort_values(["source_file", "sheet_row"]).itertuples():
        n = None if r.project_name is None else r.project_name.strip()
        c = None if r.customer_name is None else r.customer_name.strip()
        d, q, p, z = _date(r.order_date), _num(r.qty), _num(r.price, True), _num(r.realized, True)
        if not n or not c or d is None or q is None or p is None or z is None or (n, c) in known:
            continue
        known.add((n, c))
        out[(r.source_file, r.sheet_row)] = (n, c, int(q), d, d + dt.timedelta(days=30))
    return out


def test_import_matches_replay_and_is_idempotent(spark, scratch):
    root = data_root("odd")
    out = os.path.join(scratch, "import")
    new = jobs.import_order_sheets(spark, root, out).collect()
    got = {(r["source_file"], r["sheet_row"]): (r["project_name"], r["customer_name"], r["amount"],
                                                r["order_date"], r["deadline"]) for r in new}
    assert got == _replay_import(root)
    assert all(r["status"] == "done" and r["tailor_fee_per_item"] is None for r in new)
    again, _ = ingest.import_order_sheets(read_table(spark, root, "order_sheets"), read_table(spark, out, "projects"))
    assert again.count() == 0
