"""Builders for small invented tables used by the unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from seamline import schemas

AS_OF = dt.date(2025, 7, 1)

_ROSTER_DEFAULTS = dict(code="01.01", address="Jl. Contoh 1", distance_km=1.0, age=40, neat=1, punctual=1,
                        high_volume=0, committed=1, specialty="Semua", speed_white_shirt=0.0,
                        speed_scout_shirt=0.0, speed_skirt=0.0, speed_scout_trousers=0.0, speed_work_shirt=0.0,
                        speed_custom=0.0, tag_1=None, tag_2=None, cluster_id=None, cluster_label=None)


def frame(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def roster(spark, rows: list[dict]):
    full = [{**_ROSTER_DEFAULTS, **r} for r in rows]
    return frame(spark, schemas.ROSTER, full)


def tailors(spark, rows):
    return frame(spark, schemas.TAILORS, rows)


def requests(spark, rows):
    return frame(spark, schemas.REQUESTS, rows)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def qty(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.001"))
