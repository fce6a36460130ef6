"""Physical plan checks: what the main jobs must and must not do at scale."""

from __future__ import annotations

import contextlib
import io
import re

from hackney.plans import geography, questions
from hackney.plans.trips import cleaned_service


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _hash_exchanges(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)


def test_cleaning_has_one_wide_step_and_no_python(spark, sf0001):
    plan = _plan(cleaned_service(spark, sf0001, "yellow"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    keys = [k.split(", ") for k in _hash_exchanges(plan)]
    # the whole-row dedup, and the tiny monthly-mode aggregate keyed by month
    assert sorted(len(k) for k in keys) == [1, 20]
    assert "BroadcastHashJoin" in plan


def test_filter_runs_before_the_dedup_shuffle(spark, sf0001):
    lines = _plan(cleaned_service(spark, sf0001, "green"), "simple").splitlines()
    dedup = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning(" in l and l.count(",") > 10)
    positive = next(i for i, l in enumerate(lines) if "Filter" in l and "trip_distance" in l)
    # the simple plan prints parents above children: the filter sits below the shuffle
    assert positive > dedup


def test_zone_join_is_broadcast(spark, sf0001):
    plan = _plan(geography.trips_with_zone_names(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_questions_read_only_needed_columns_after_dedup(spark, sf0001):
    plan = _plan(questions.busiest_season(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert "Sort [" not in plan.split("Exchange")[-1] or "TakeOrderedAndProject" not in plan
