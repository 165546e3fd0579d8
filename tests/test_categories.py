"""Category statistics against DuckDB statements, and the approximate median's rank bound."""

from __future__ import annotations

import numpy as np
import pytest

from sql_checks import check_against_sql, duck
from tessera.plans import categories as C

CASES = [
    ("category_links_clean", C.category_links_clean, C.LINKS_CLEAN_SQL),
    ("category_sizes", C.category_sizes, C.SIZES_SQL),
    ("category_top_categories", C.category_top_categories, C.TOP_CATEGORIES_SQL),
    ("category_page_stats", C.category_page_stats, C.PAGE_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_category_jobs_match_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, ["wiki_categories"])


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approximate_median_within_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = C.category_page_median_approx(spark, data_dir).first()["median_categories"]
    counts = np.sort(duck(C._LINKS_SQL + "SELECT categories FROM per_page", data_dir, ["wiki_categories"])["categories"])
    n = len(counts)
    positions = np.nonzero(counts == got)[0]
    assert np.min(np.abs(positions + 1 - n / 2)) <= 0.1 * n + 1
