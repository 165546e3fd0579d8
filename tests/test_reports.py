"""Jobs log the counts that their users need to judge a run."""

from __future__ import annotations

import logging

import pytest

from sql_checks import duck
from tessera.plans import court, trips, wiki

COUNTED = {
    "trips before cleaning: {rows_read}, after cleaning: {rows_clean}": (trips.CLEANING_AUDIT_SQL, "trips", [trips.trip_top_vehicles, trips.trip_top_vehicle_drivers, trips.trip_top_drivers_by_rate]),
    "{read} lines read, {kept} documents kept, {skipped} malformed lines skipped": (
        "SELECT read, kept, read - kept AS skipped FROM (SELECT count(*) AS read FROM wiki_lines), (SELECT count(*) AS kept FROM (" + wiki.PARSE_DOCS_SQL + "))", "wiki_lines", [wiki.wiki_parse_docs],
    ),
}


@pytest.mark.parametrize("message", COUNTED)
def test_row_counts_are_logged(spark, odd, caplog, message):
    sql, table, jobs = COUNTED[message]
    expected = message.format(**{k: int(v) for k, v in duck(sql, odd, [table]).iloc[0].items()})
    for job in jobs:
        caplog.clear()
        with caplog.at_level(logging.INFO, "tessera"):
            job(spark, odd)
        assert expected in [r.getMessage() for r in caplog.records], job


def test_training_is_logged(spark, odd, caplog):
    with caplog.at_level(logging.INFO, "tessera"):
        court.court_weighted_logistic(spark, odd)
        court.court_parse_labelled(spark, odd)
        court.court_text_logistic(spark, odd)
    text = "\n".join(r.getMessage() for r in caplog.records)
    for part in ("step 1 cost", "top-weighted words: ", "malformed lines skipped", "logistic fitted in", "logistic fitted and scored in"):
        assert part in text
