"""Quality filtering by weak supervision.

Each rule looks at one statistic of a text and votes good, votes bad or abstains. No rule is
trusted alone: expectation-maximisation over the votes of the whole corpus estimates how often
each rule is right about good and about bad texts, and a text is judged by the posterior
probability that it is good. Hard limits on length and repetition still apply.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import map_batches, packed, stage_table, unpacked
from tessera.llm.wordhash import LINES, SPACED_CASED, hash_words, mix, per_text, shingles, text_slices
from tessera.session import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
KEEP_FROM = 0.5

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower", "n_lines", "n_marked_words"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LOWER = np.isin(np.arange(256), list(range(97, 123)))
_MARKS = np.isin(np.arange(256), list(b"#*$%&|<>!?~^=_\\{}[]"))


class Rule(NamedTuple):
    """Votes bad from ``bad`` on and good up to ``good`` (the other way round if bad < good)."""

    name: str
    value: Column
    good: float
    bad: float

    def vote(self) -> Column:
        rising = self.bad > self.good
        bad = self.value >= self.bad if rising else self.value <= self.bad
        good = self.value <= self.good if rising else self.value >= self.good
        return F.when(bad, F.lit(-1)).when(good, F.lit(1)).otherwise(F.lit(0))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def rules() -> list[Rule]:
    """The rules; a text without words gives shares of 0 and fails by its length."""
    return [
        Rule("length", F.col("n_words").cast("double"), 30, MIN_WORDS),
        Rule("symbols", _share("n_symbols", "n_words"), 0.02, 0.10),
        Rule("repeated_words", _share("n_repeat_words", "n_words"), 0.02, 0.15),
        Rule("repeated_lines", _share("n_dup_lines", "n_lines"), 0.0, 0.25),
        Rule("capitals", _share("n_upper", "n_letters"), 0.10, 0.40),
        Rule("marked_words", _share("n_marked_words", "n_words"), 0.03, 0.20),
        Rule("word_length", F.abs(_share("word_chars", "n_words") - 6.0), 2.5, 5.0),
    ]


def _repeats(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each key how often its owner has it."""
    _, back, count = np.unique(mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    return count[back]


def _text_signals(texts: pa.Array) -> list[np.ndarray]:
    """The columns of SIGNALS for a text column; null texts count as empty."""
    words = hash_words(texts, SPACED_CASED)
    data, offsets, first = words.data, words.offsets, words.first
    n_words, texts_at = np.diff(first), np.arange(len(texts))
    leading = ((data & 0xC0) != 0x80) & (SPACED_CASED[data] != 0)

    runs, valid = shingles(words, WINDOW)
    starts = np.flatnonzero(valid)
    covered = np.zeros(len(runs), bool)
    again = starts[_repeats(runs[starts], np.repeat(texts_at, n_words)[starts]) > 1]
    for k in range(WINDOW):
        covered[again + k] = True

    lines = hash_words(texts, LINES)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owner = np.repeat(texts_at, np.diff(lines.first))[filled]
    n_lines = np.bincount(owner, minlength=len(texts))
    distinct = np.unique(mix(lines.hashes[filled] ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    n_dup_lines = n_lines - np.bincount(owner[distinct], minlength=len(texts))

    marks = np.r_[0, np.cumsum(_MARKS[data])]
    marked = marks[words.ends] > marks[words.starts]
    return [
        n_words, per_text(leading, offsets), per_text(_SYMBOLS[data], offsets), n_dup_lines, per_text(covered, first),
        per_text(_UPPER[data], offsets), per_text(_LOWER[data], offsets), n_lines, per_text(marked, first),
    ]


def quality_signals(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of each document and the struct ``_signals`` of its text statistics.

    The text goes through Python once, also where it is one of the kept columns.
    """

    def run(batches):
        for batch in text_slices(batches, "text"):
            values = [pa.array(v.astype(np.int64)) for v in _text_signals(batch.column("text"))]
            signals = pa.StructArray.from_arrays(values, SIGNALS)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), signals], [*keep, "_signals"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    schema = ", ".join([*columns, f"_signals struct<{', '.join(f'{s}: long' for s in SIGNALS)}>"])
    return map_batches(docs.select(*keep, *["text"] * ("text" not in keep)), run, schema)


def _votes(signals: DataFrame) -> DataFrame:
    flat = signals.select("_signals.*").withColumn("n_letters", F.col("n_upper") + F.col("n_lower"))
    return flat.select(*(r.vote().alias(r.name) for r in rules()))


def fit_rule_weights(signals: DataFrame, rounds: int = 50) -> tuple[float, np.ndarray]:
    """Log-odds of a good text before any vote, and those each rule adds by its vote.

    The corpus enters as counts of vote patterns, of which there are at most 3 to the number of
    rules. Each round weighs the patterns by their posterior, then re-estimates how often a rule
    that votes says good about good and about bad texts. Estimates start from the majority of
    votes and are smoothed by one vote of each kind, so unanimous rules stay finite.
    Returns an array of (rules, 2): the weights of the votes bad and good.
    """
    names = [r.name for r in rules()]
    rows = _votes(signals).groupBy(*names).count().collect()
    votes = np.array([r[:-1] for r in rows], float).reshape(len(rows), len(names))
    count = np.array([r[-1] for r in rows], float)
    good = np.clip(0.5 + votes.sum(1) / (2 * np.maximum(np.abs(votes).sum(1), 1)), 0.01, 0.99)
    prior, weights = 0.0, np.zeros((len(names), 2))
    for _ in range(rounds if len(rows) else 0):
        says = []
        for belief in (good, 1 - good):
            yes = ((votes > 0) * (count * belief)[:, None]).sum(0) + 1
            no = ((votes < 0) * (count * belief)[:, None]).sum(0) + 1
            says.append(yes / (yes + no))
        weights = np.stack([np.log((1 - says[0]) / (1 - says[1])), np.log(says[0] / says[1])], 1)
        prior = np.log(((count * good).sum() + 1) / ((count * (1 - good)).sum() + 1))
        score = prior + (votes < 0) @ weights[:, 0] + (votes > 0) @ weights[:, 1]
        good = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
    return float(prior), weights


def judged(signals: DataFrame, prior: float, weights: np.ndarray) -> DataFrame:
    """Adds ``_base_failed`` and ``_posterior``, the probability that a text is good."""
    fields = {s: F.col("_signals")[s] for s in SIGNALS}
    wide = signals.withColumns({s: c for s, c in fields.items()} | {"n_letters": fields["n_upper"] + fields["n_lower"]})
    score = F.lit(prior)
    for rule, (bad, good) in zip(rules(), weights.tolist()):
        score = score + F.when(rule.vote() < 0, F.lit(bad)).when(rule.vote() > 0, F.lit(good)).otherwise(F.lit(0.0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return wide.withColumns({"_base_failed": failed, "_posterior": 1 / (1 + F.exp(-score))})


def rule_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics, posterior quality and verdict of every document.

    One row for each input row, in columns ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, posterior, kept``. A null or empty text has zero
    counts and is not kept; equal texts get equal verdicts; an empty table gives an empty one.
    """
    signals = stage_table(quality_signals(docs, ["doc_id"]), "signals")
    result = judged(signals, *fit_rule_weights(signals))
    kept = ~F.col("_base_failed") & (F.col("_posterior") >= KEEP_FROM)
    return result.select("doc_id", *SIGNALS[:5], F.col("_base_failed").alias("base_failed"), F.col("_posterior").alias("posterior"), kept.alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents whose verdict is to keep them, with their own columns."""
    prior, weights = fit_rule_weights(quality_signals(docs, []))
    result = judged(quality_signals(packed(docs, "text"), ["row", "text"]), prior, weights)
    return result.where(~F.col("_base_failed") & (F.col("_posterior") >= KEEP_FROM)).select(*unpacked(docs.columns, "text"))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics and keep-or-drop verdicts for the whole ``documents`` table."""
    return rule_verdicts(read_table(spark, sf_dir, "documents"))
