"""Every job that has a SQL statement of its result is compared with that
SQL run by DuckDB over the same Parquet tables, on the smallest scale and on
the table copy with NULLs, repeated rows and repeated keys."""

import importlib

import pytest

from tests.compare import assert_same, data_root, duck

MODULES = ["allocation", "finance", "stock", "workforce", "validation", "changes", "sources", "streaming",
           "dashboard"]
SCALES = ["sf0.001", "odd"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"seamline.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def cons():
    return {s: duck(data_root(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("module,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
def test_job_matches_sql(spark, cons, scale, module, name):
    mod = importlib.import_module(f"seamline.plans.{module}")
    df = getattr(mod, name)(spark, data_root(scale))
    sql = getattr(mod, name.upper() + "_SQL")
    cols = None
    if name == "plan_messages":
        cols = ["request_id", "mode", "pcs", "days", "target_text"]
    assert_same(df, cons[scale], sql, cols)
