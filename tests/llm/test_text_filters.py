"""Quality rules, decontamination, personal data and licences on small tables."""

from __future__ import annotations

import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
from corpus_rows import ODD, prose, table

from tessera.llm.decontamination import contaminated_passages, drop_contaminated, masks_for, seed_hits
from tessera.llm.licenses import license_notices
from tessera.llm.personal_data import personal_spans, redact, redact_documents
from tessera.llm.quality_rules import keep_good_documents, rule_verdicts
from pyspark.sql import functions as F


def test_rule_counts(spark):
    text = "a b c d e\nx # a b c d e\n\nx # a b c d e\nlast"
    row = rule_verdicts(table(spark, [(1, text)])).first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (20, 23, 2, 1, 19)
    assert row["base_failed"] and not row["kept"]


def test_rules_keep_prose_and_drop_junk(spark):
    good = [(i, prose(i, 100)) for i in range(60)]
    shouted = [(100 + i, " ".join(f"{w.upper()}!!" for w in prose(i, 100).split())) for i in range(8)]
    marked = [(200 + i, " ".join(f"{w}###" for w in prose(i, 100).split())) for i in range(8)]
    docs = table(spark, good + shouted + marked + ODD[:5])
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))
    assert rule_verdicts(docs.limit(0)).count() == 0


def test_replaced_words_do_not_hide_a_benchmark_passage(spark):
    item = prose(999, 30)
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    words = item.split()
    words[3] = words[14] = words[22] = "other"
    near = prose(1, 40) + " " + ", ".join(words).upper() + ". " + prose(2, 40)
    docs = table(spark, [(1, near), (2, prose(3, 200)), (3, " ".join(words[:9])), *[(i + 10 if i else i, t) for i, t in ODD]])
    found = contaminated_passages(docs, benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 7)]
    assert drop_contaminated(docs, benchmark).count() == docs.count() - 1
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_case_of_accented_letters_does_not_hide_a_benchmark_passage(spark):
    item = "été à l'école où naît ça même élève élu âgé forêt très près déjà prêt"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = table(spark, [(1, f"{prose(1, 30)} {item.upper()}!!"), (2, prose(2, 30))])
    assert [r["doc_id"] for r in contaminated_passages(docs, benchmark).collect()] == [1]


def test_short_benchmark_items_match_whichever_words_are_replaced(spark):
    rows, items, expected = [], [], set()
    for n, replaced in ((1, 0), (4, 0), (8, 0), (9, 1), (10, 2), (11, 2), (12, 2)):
        item = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for count in (replaced, replaced + 1):
            for places in combinations(range(n), count):
                doc_id = len(rows)
                rows.append((doc_id, f"before {' '.join('other' if i in places else w for i, w in enumerate(item))} after"))
                expected |= {(doc_id, n)} if count == replaced else set()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated_passages(table(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected


# Invented contact data; the card and account numbers are published test numbers.
CONTACT = "mail jo@example.com_x or a.b@c.d.org, 10.0.0.1 300.1.1.1, card 4111 1111 1111 1111 (not 4111 1111 1111 1112), +1 (555) 123-4567, iban DE89 3704 0044 0532 0130 00, ssn 123-45-6789 😀 1.2.3.4"


def test_personal_data_is_found_confirmed_and_redacted(spark):
    docs = table(spark, [(1, CONTACT), *ODD])
    spans = docs.where("doc_id = 1 and text is not null and length(text) > 50").select(personal_spans(F.col("text")).alias("s")).first()["s"]
    assert [(s["kind"], CONTACT[s["start"] : s["end"]]) for s in spans] == [
        ("email", "jo@example.com"), ("email", "a.b@c.d.org"), ("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 123-4567"), ("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "123-45-6789"),
    ]
    clean = redact_documents(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    text = clean.where("text like 'mail%'").first()["text"]
    assert text.startswith("mail [EMAIL]_x or [EMAIL], [IP] 300.1.1.1, card [CARD] (not") and text.endswith("ssn [SSN] 😀 [IP]")


def found_in(spark, text, kind):
    spans = spark.createDataFrame([(text,)], "text string").select(personal_spans(F.col("text")).alias("s")).first()["s"]
    return [text[s["start"] : s["end"]] for s in spans if s["kind"] == kind]


def test_long_lists_of_contacts(spark):
    """Made-up addresses, more than are folded at a time, some with a phone number inside."""
    names = [f"é{'+49301234567' if i % 7 == 0 else 'user'}{i}@mail.example" for i in range(250)]
    text = "; ".join(names) + " end"
    found = spark.createDataFrame([(text,)], "text string").withColumn("s", personal_spans(F.col("text")))
    row = found.select("s", redact(F.col("text"), F.col("s")).alias("clean")).first()
    mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[a-z.]+", text)]
    assert [(s["start"], s["end"]) for s in row["s"] if s["kind"] == "email"] == mails
    assert sum(s["kind"] == "phone" for s in row["s"]) == 36
    # Overlapping spans become one, named after the first that ends.
    assert row["clean"] == "; ".join("é[PHONE]" if i % 7 == 0 else "é[EMAIL]" for i in range(250)) + " end"


def test_context_counts_for_every_number_of_a_list(spark):
    # Made-up numbers.
    assert found_in(spark, "SSN: 123-45-6789, 234-56-7890, 345-67-8901", "ssn") == ["123-45-6789", "234-56-7890", "345-67-8901"]
    assert found_in(spark, f"SSN: 123-45-6789{' ' * 40}234-56-7890", "ssn") == ["123-45-6789"]


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers; the reference before the last one is made up.
    spain, belgium, austria = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201"
    text = f"IBAN {spain} BIC CAIXESBB, {belgium} {austria} BANK, AB12 3456 7890 {spain} EUR"
    assert found_in(spark, text, "iban") == [spain, belgium, austria, spain]


def test_licence_names_and_edited_notices(spark):
    quoted = "(c) Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software and associated documentation files"
    docs = table(spark, [(1, "The MIT License; GNU general\npublic License. MIT-license"), (2, quoted), (3, "mit licensee"), *[(i and i + 10, t) for i, t in ODD]])
    found = {r["doc_id"]: [(n["label"], n["named"], n["start"]) for n in r["notices"]] for r in license_notices(docs, ["doc_id"]).collect()}
    assert sorted(found[1]) == [("gpl", True, 4), ("mit", True, 1), ("mit", True, 7)]
    assert {(label, named) for label, named, _ in found[2]} == {("mit", False)}
    assert not any(v for k, v in found.items() if k not in (1, 2))
    words = license_notices(docs, ["doc_id"]).where("doc_id = 1").first()["n_words"]
    assert words == len(re.findall(r"\w+", "The MIT License; GNU general\npublic License. MIT-license"))


def test_memory_of_the_seed_search_stays_small():
    text = prose(1, 2000)
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(400)], "text_hash": [*range(400)], "text": [text] * 400})
    masks = tuple(mask for length in range(1, 14) for mask in masks_for(length))
    tracemalloc.start()
    assert sum(found.num_rows for found in seed_hits([batch], masks, np.zeros(1 << 23, np.uint8))) == 0
    assert tracemalloc.get_traced_memory()[1] < 50 << 20
    tracemalloc.stop()
