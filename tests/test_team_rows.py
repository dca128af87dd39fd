"""Rankings and teams that are far larger than the tables they come from."""

import random

import pytest

from seamline.operators import common, scoring
from seamline.plans import allocation
from tests.rows import AS_OF, requests, roster, tailors
from tests.test_staffing import made_up

REQUEST_CATEGORIES = ["Rok Seragam", "Kemeja/Batik", "Custom/Gamis/Sulit", "Jaket", None]


def tables(spark, seed):
    """Requests, roster and tailors made up for the test; some teams are all idle tailors, some speeds negative."""
    rng = random.Random(seed)
    orders, lines, people = made_up(seed)
    for line in lines[::9]:
        line["speed_work_shirt"] = -2.0
    asked = [dict(request_id=o["id"], project_name=f"P{o['id']}", category=rng.choice(REQUEST_CATEGORIES), pcs=o["pcs"],
                  deadline=o["deadline"], cap=rng.choice([None, 0, 2, 30])) for o in orders]
    return requests(spark, asked), roster(spark, lines), tailors(spark, people)


@pytest.mark.parametrize("query", ["select_teams", "split_pieces", "notification_links"])
def test_team_rows_are_not_shuffled(spark, monkeypatch, query):
    monkeypatch.setattr(allocation, "_tables", lambda *_: tables(spark, 5))
    monkeypatch.setattr(allocation, "read_table", lambda *_: None)
    plan = getattr(allocation, query)(spark, "")._jdf.queryExecution().sparkPlan().toString()
    assert not {"Exchange", "Window", "Aggregate"} & set(plan.split("Join")[0].replace("+-", " ").split())


def test_one_class_is_ranked_for_its_requests_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "PART", 16)
    lines = [dict(row_no=i, name=f"N{i}", speed_skirt=3.0) for i in range(400)]
    asked = requests(spark, [dict(request_id=1, category="Rok Seragam", pcs=60, deadline=AS_OF)])
    ranked = scoring.rank_tailors(asked, roster(spark, lines), tailors(spark, []), AS_OF)
    assert ranked.selectExpr("spark_partition_id() AS task").distinct().count() > 1


def test_categories_with_the_same_telling_words_share_a_ranking(spark):
    asked = requests(spark, [dict(request_id=i, category=c, pcs=30, deadline=AS_OF) for i, c in enumerate(
        ["Jaket", "Topi", None, "rok mini", "ROK panjang", "seragam rok"])])
    lines = [dict(row_no=1, name="A", specialty="Rok"), dict(row_no=2, name="B", specialty="Seragam")]
    ranking = scoring.build_ranking(asked, roster(spark, lines), tailors(spark, []), AS_OF)
    assert ranking.classes.count() == 3
    best = {r.request_id: r.row_no for r in scoring.top_candidates(ranking, 1).collect()}
    assert best == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
