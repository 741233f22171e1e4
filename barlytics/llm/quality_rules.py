"""Quality filter by weak supervision.

Simple rules look at text statistics and vote for or against a document, or
abstain. Expectation-maximisation over the vote patterns estimates how accurate
each rule is and how common good documents are. A document is kept when its
posterior probability of being good is high enough, so one failed rule alone does
not reject it.

Null and empty texts have no words and fail the base limits. Repeated rows are
judged alike. An empty table gives an empty result and the starting accuracies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.text import SPACE, UPPER, WORD, by_ids, saved, word_hashes

WINDOW = 8
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for it with die der und das von zu mit den ein nicht "
    "le la les de des et un une que dans el los las en y por con del se"
).split()

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ends",
         "n_function", "n_capitals", "n_stutter"]


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add the statistics named in STATS, all of the whole text.

    ``n_repeat_words`` counts the words inside windows of eight words that occur at
    least twice in the text. Equal windows are neighbours after sorting by hash, and
    only texts with a repeated window are sorted.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.withColumn("_h", word_hashes(F.col("text"))).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    )
    windows = lines.withColumn(
        "_w",
        F.expr(
            f"if(size(_h) < {WINDOW}, array(), transform(sequence(0, size(_h) - {WINDOW}), i -> xxhash64("
            + ", ".join(f"get(_h, i + {k})" for k in range(WINDOW))
            + ")))"
        ),
    )
    ordered = windows.withColumn(
        "_s",
        F.expr("if(size(array_distinct(_w)) = size(_w), null, sort_array(transform(_w, (x, i) -> struct(x as x, i as i))))"),
    )
    repeats = ordered.withColumn(
        "_p",
        F.expr(
            "sort_array(transform(filter(transform(_s, (e, k) -> struct(e.i as i, "
            "e.x <=> get(_s, k - 1).x or e.x <=> get(_s, k + 1).x as twice)), e -> e.twice), e -> e.i))"
        ),
    )
    covered = F.expr(
        f"aggregate(_p, struct(0L as n, -{WINDOW} as last), "
        f"(s, p) -> struct(s.n + least({WINDOW}, p - s.last) as n, p as last), s -> s.n)"
    )
    known = F.array(*[F.xxhash64(F.lit(w)) for w in FUNCTION_WORDS])
    return repeats.withColumns({
        "n_words": F.size("_h").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_ends": F.regexp_count(text, F.lit(r"[.!?](?=[\x20\x09-\x0D]|$)")).cast("long"),
        "n_capitals": (F.length(text) - F.length(F.translate(text, UPPER, ""))).cast("long"),
        "n_stutter": F.size(F.expr("filter(_h, (h, i) -> h = get(_h, i - 1))")).cast("long"),
        "n_function": F.size(F.filter("_h", lambda h: F.array_contains(known, h))).cast("long"),
    }).drop("_h", "_lines", "_w", "_s", "_p")


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_votes() -> dict[str, Column]:
    """1 for a good document, -1 for a bad one, 0 where the rule has no opinion."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    long_enough = F.col("n_words") >= 30
    return {
        "symbols": vote(share("n_symbols", "n_words") > 0.1, share("n_symbols", "n_words") < 0.05),
        "capitals": vote(share("n_capitals", "word_chars") > 0.4, share("n_capitals", "word_chars") < 0.2),
        "repeated_lines": vote((F.col("n_dup_lines") >= 3) & (share("n_dup_lines", "n_lines") > 0.3),
                               (F.col("n_lines") >= 3) & (F.col("n_dup_lines") == 0)),
        "repeated_words": vote(share("n_repeat_words", "n_words") > 0.2,
                               long_enough & (share("n_repeat_words", "n_words") < 0.02)),
        "stutter": vote(share("n_stutter", "n_words") > 0.2, long_enough & (share("n_stutter", "n_words") < 0.02)),
        "word_length": vote((share("word_chars", "n_words") < 2.5) | (share("word_chars", "n_words") > 12),
                            share("word_chars", "n_words").between(3, 9)),
        "sentence_ends": vote(long_enough & (share("n_ends", "n_words") < 0.005), share("n_ends", "n_words") > 0.02),
        "function_words": vote(long_enough & (share("n_function", "n_words") < 0.02),
                               share("n_function", "n_words") > 0.06),
    }


VOTES = (-1, 0, 1)
# Starting chances of each vote, for bad and for good documents, before any document is seen.
START = {"bad": (0.3, 0.3, 0.4), "good": (0.02, 0.28, 0.7)}


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and how often each rule casts each vote on bad and good ones."""

    prior: float
    bad: dict[str, tuple[float, ...]]
    good: dict[str, tuple[float, ...]]

    def weight(self, rule: str, vote: int) -> float:
        """Log odds for good that a vote adds. A vote never argues against its own side."""
        k = VOTES.index(vote)
        odds = math.log(self.good[rule][k] / self.bad[rule][k])
        return min(odds, 0.0) if vote < 0 else max(odds, 0.0) if vote > 0 else 0.0

    def probability(self, votes: dict[str, int]) -> float:
        score = math.log(self.prior / (1 - self.prior)) + sum(self.weight(r, v) for r, v in votes.items())
        return 1 / (1 + math.exp(-score))

    def posterior(self, votes: dict[str, Column]) -> Column:
        """Probability that a document with these votes is good."""
        score = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, vote in votes.items():
            score = score + F.when(vote < 0, self.weight(rule, -1)).when(vote > 0, self.weight(rule, 1)).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def fit_label_model(stats: DataFrame, steps: int = 30, trust: float = 0.01) -> LabelModel:
    """Estimate how reliable each rule is from the votes of all documents, without labels.

    Spark counts documents with equal votes. There are at most 3 to the power of
    the number of rules such patterns, however large the table is, so
    expectation-maximisation runs over these counts alone. The starting chances
    keep the weight of ``trust`` times the number of documents.
    """
    votes = rule_votes()
    patterns = [
        ({r: row[r] for r in votes}, row["_n"])
        for row in stats.select(*[v.alias(r) for r, v in votes.items()]).groupBy(*votes).agg(F.count("*").alias("_n")).collect()
    ]
    model = LabelModel(0.85, dict.fromkeys(votes, START["bad"]), dict.fromkeys(votes, START["good"]))
    total = sum(n for _, n in patterns)
    if not total:
        return model
    for _ in range(steps):
        good = [model.probability(v) for v, _ in patterns]

        def chances(start: tuple[float, ...], share: list[float], rule: str) -> tuple[float, ...]:
            seen = [trust * total * s + sum(n * g for (v, n), g in zip(patterns, share) if v[rule] == vote)
                    for s, vote in zip(start, VOTES)]
            return tuple(x / sum(seen) for x in seen)

        bad = [1 - g for g in good]
        model = LabelModel(
            min(0.98, max(0.5, sum(n * g for (_, n), g in zip(patterns, good)) / total)),
            {r: chances(START["bad"], bad, r) for r in votes},
            {r: chances(START["good"], good, r) for r in votes},
        )
    return model


def with_verdict(stats: DataFrame, model: LabelModel, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``good_probability`` and ``kept`` to rows that have the statistics."""
    return (
        stats.withColumn("base_failed", base_failed())
        .withColumn("good_probability", model.posterior(rule_votes()))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its statistics, verdict and probability, without the text."""
    stats = saved(with_text_stats(docs.select("doc_id", "text")).drop("text"))
    return with_verdict(stats, fit_label_model(stats))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Only the ids of rejected documents are joined back, so texts are shuffled only when
    these are too many to send to every executor. Rows that repeat a rejected doc_id go
    with it; rows without a doc_id stay.
    """
    return by_ids(docs, judge_quality(docs).where("not kept"), "left_anti")
