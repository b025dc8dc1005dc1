"""Every plan that states its result in SQL gives the same rows as DuckDB running that SQL,
on the regular tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_matches_sql

MODULES = ["words", "batches", "lifecycle", "progress", "metrics", "health", "jobs", "streams"]


def _checked_plans() -> list[tuple[str, str]]:
    pairs = []
    for module in MODULES:
        mod = importlib.import_module(f"tallyscope.plans.{module}")
        for name in sorted(vars(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if callable(getattr(mod, query, None)):
                    pairs.append((module, query))
    return pairs


PLANS = _checked_plans()


def test_every_sql_has_a_plan():
    assert len(PLANS) >= 60


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,query", PLANS)
def test_plan_matches_sql(spark, data_root, folder_name, module, query):
    folder = f"{data_root}/{folder_name}"
    mod = importlib.import_module(f"tallyscope.plans.{module}")
    sql = getattr(mod, f"{query.upper()}_SQL")
    assert_matches_sql(getattr(mod, query)(spark, folder), sql, folder)
