"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import itertools

from corpus_rows import ODD, prose, table

from tessera.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def _edited(text: str, places) -> str:
    words = text.split()
    for i in places:
        words[i] = f"changed{i}"
    return " ".join(words)


def _expected(texts, width=5):
    sets = {}
    for i, text in texts:
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_those_of_all_pairs(spark):
    texts = [(i, prose(i, 120)) for i in range(40)]
    texts += [(100 + i, _edited(prose(i % 8, 120), [(7 * i) % 120, (31 * i) % 120][: i % 3])) for i in range(60)]
    texts += [(200, "two words"), (201, "Two\nwords"), (202, "other words")]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert found == _expected(texts)


def test_odd_rows(spark):
    rows = near_duplicate_groups(table(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert all(r["component_id"] == r["doc_id"] and r["kept"] for r in rows)
    docs = table(spark, ODD)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(ODD) - 1  # the repeated row
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.limit(0)).count() == 0
