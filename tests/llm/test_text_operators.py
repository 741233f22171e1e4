"""Each text operator on small rows: known answers, brute force, and odd rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barlytics.llm import (
    decontamination, jaccard_join, license_scan, license_texts, lm_scoring, mixing, personal_data, quality_rules, queries, quote_linking, secret_scan, sharding,
)

DOCS = "doc_id long, text string, source string, h string"
PICK = random.Random(3)
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu", "ri", "so") for b in ("tan", "ver", "wel", "xim", "yor", "zub")]


def prose(n: int) -> str:
    return " ".join(PICK.choice(VOCABULARY) + str(PICK.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, null, empty, repeated and very long ones."""
    base = prose(120)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in (10, 50, 90)]
    texts = [base, base.upper(), *near, None, "", " \n\t", "one two", "one two", prose(60), prose(60), prose(3000), "a b c d e"]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[10]], DOCS).cache()


def test_similarity_groups_match_brute_force(spark, docs):
    # Invented short texts whose only similar partner meets them by few shingles.
    m = [f"m{k}" for k in range(24)]
    short = [m[:17], ["u", *m, "p"], m[:15], m[:16], m[:21], m[:22], *[[x, *m, y] for x, y in ("uq", "ur", "vp", "vq", "vr")]]
    docs = docs.union(spark.createDataFrame([(101 + i, " ".join(w), "s", "x") for i, w in enumerate(short)], DOCS))
    sets = {}
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.link_similar(docs).collect()}
    assert found == {(i, len(s), group[i]) for i, s in sets.items()}


def test_quality_statistics_and_verdict(spark):
    good = ". ".join(f"The {prose(3)} of {prose(3)} is in the {prose(2)} and it was {prose(2)} for that" for _ in range(6)) + "."
    rows = [(1, good), (2, "short"), (3, None), (4, "again and again we say the same old thing " * 9), (5, "a #b\na #b\n\n")]
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and not any(found[i].kept for i in (2, 3, 4, 5))
    assert (found[5].n_words, found[5].word_chars, found[5].n_symbols, found[5].n_dup_lines) == (4, 6, 2, 1)
    assert found[4].n_repeat_words == found[4].n_words == 81


def test_benchmark_passages_with_a_replaced_word_are_found(spark, docs):
    item = prose(40)
    words = item.split()
    words[20] = "replaced"
    leak = spark.createDataFrame([(99, f"{prose(30)} {' '.join(words)} {prose(5)}", "s1", "x")], DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs.union(leak), items).collect()
    assert [(r.doc_id, r.item_id, r.equal_words, r.starts_at) for r in found] == [(99, 7, 39, 30)]
    assert decontamination.without_benchmark(docs.union(leak), items).count() == docs.count()


def test_benchmark_passages_with_several_replaced_words_are_found(spark):
    """Any two words of a short item, and every fifth word of a long one. The texts are invented."""
    short, long = ([f"{name}{k}" for k in range(n)] for name, n in (("s", 16), ("l", 40)))
    changed = lambda words, places: " ".join("other" if k in places else w for k, w in enumerate(words))
    texts = [changed(short, (i, k)) for k in range(16) for i in range(k)] + [changed(long, range(k, 40, 5)) for k in range(5)]
    leaks = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.equal_words) for r in decontamination.benchmark_overlaps(leaks, items).collect()}
    assert found == {i: (1, 14) if i < 120 else (2, 32) for i in range(125)}


def test_only_whole_passages_count_as_leaks(spark):
    """A phrase in common is no leak; short items are found word for word. All texts are invented."""
    common = "at the end of the day it was all"
    often = lambda n: " ".join(PICK.choice(["the", "of", "and", prose(1), prose(1), prose(1)]) for _ in range(n))
    long, short = f"{often(500)} {common} {often(500)}", prose(8)
    items = spark.createDataFrame([(1, f"{often(500)} {common} {often(500)}"), (2, short), (3, "Two words"), (3, "Two words")], "item_id long, text string")
    texts = [long, f"{prose(20)} {short.upper()}. {prose(20)}", " ".join(short.split()[:7]), "two words!", "these two words", None, ""]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, item_id string")
    assert {(r.doc_id, r.item_id, r.starts_at) for r in decontamination.benchmark_overlaps(docs, items).collect()} == {(1, 2, 20), (3, 3, 0)}
    assert decontamination.benchmark_overlaps(docs.limit(0), items).isEmpty()
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == len(texts) + 1


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, prose(PICK.randrange(1, 60)), f"s{i % 4}" if i % 4 else None, "x") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    sizes = mixing.text_sizes(docs)
    mixed = mixing.with_copies(sizes, sizes).withColumn("taken", F.col("size") * F.col("copies"))
    assert mixed.where("copies < 0 or copies > 2").isEmpty()
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 60
    once, twice = (sorted(r.doc_id for r in mixing.mix(docs).collect()) for _ in range(2))
    assert once == twice and mixing.mix(docs).columns == docs.columns


def test_shards_have_equal_counts_and_keep_equal_texts_together(spark):
    docs = spark.createDataFrame([(i, f"text {i // 3}" if i < 90 else None, "s", "x") for i in range(203)], DOCS)
    rows = sharding.balanced_shards(docs, sharding.equal_text_links(docs), 8).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert len(rows) == 203 and all(slots == list(range(len(slots))) for slots in shards.values())
    assert {len(slots) for slots in shards.values()} == {25, 26}
    together = sum(len({r.shard for r in rows if r.text == f"text {k}"}) == 1 for k in range(30))
    assert together >= 25


def test_small_groups_stay_whole_next_to_a_very_large_one(spark):
    """A thousand pairs of equal texts, and a third of all rows with one more text."""
    pairs = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("pair "), F.floor(F.col("id") / 2)).alias("text"), F.lit("x").alias("shard"))
    large = spark.range(2000, 3000).select(F.col("id").alias("doc_id"), F.lit("again").alias("text"), F.lit("x").alias("shard"))
    for docs in (pairs, pairs.union(large)):
        placed = sharding.balanced_shards(docs, sharding.equal_text_links(docs)).select("text", "shard", "slot").cache()
        counts = [r["count"] for r in placed.groupBy("shard").count().collect()]
        assert len(counts) == 16 and max(counts) - min(counts) <= 1
        spread = {r.text: r.n for r in placed.groupBy("text").agg(F.count_distinct("shard").alias("n")).collect()}
        assert sum(n > 1 for text, n in spread.items() if text != "again") <= 20
        assert spread.get("again", 0) <= 10


def test_certain_personal_data_equals_plain_patterns():
    # Invented addresses and numbers.
    text = "a@b.c_d@e.f x@@y.z +1 (017) 555-7713, 4524132264652876 1.2.3.4.5 300.1.1.1 00000000001.2.3.4 é q@r.de"
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    found = personal_data.base_spans(text)
    assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in plain.finditer(text)]
    assert [text[s:e] for k, s, e in found if k == "ip"] == ["1.2.3.4", "00000000001.2.3.4"]
    assert [text[s:e] for k, s, e in found if k == "phone"] == ["+1 (017) 555-7713"]
    assert personal_data.base_spans("9" * 200_000 + "@" * 1000) == []


def test_all_labelers_propose_personal_data(spark):
    """Names in a list, after a title and after an introduction; the people and numbers are invented."""
    texts = ["Hello, my name is James Brown and", "Call Dr. Xaver Zubli today", "I am signed Quorra Vint here", "then Maria Lopez came",
             "Phone 415-555-0134 now", "0" * 5000 + ".1.2.3 ok", "The House of Lords", None]
    rows = spark.createDataFrame([(2**60 + 1 if i == 0 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    found = personal_data.find_personal_data(rows).collect()
    spans = [[t[s.start : s.end] for s in r.spans] for t, r in zip(texts, found)]
    assert spans == [["James Brown"], ["Dr. Xaver Zubli"], ["Quorra Vint"], ["Maria Lopez"], ["415-555-0134"], ["0" * 5000 + ".1.2.3"], [], []]
    assert [r.doc_id for r in found] == [2**60 + 1] + [None] * 7


def test_personal_data_takes_time_in_proportion():
    """Very many invented addresses and phones in one text."""
    text = "a@b.cd 415-555-0134 Anna Vint " * 30_000
    start = time.monotonic()
    assert len(list(personal_data.candidates(text, personal_data.base_spans(text)))) == 60_000
    assert time.monotonic() - start < 20


def test_ids_beyond_a_double_stay_apart_next_to_a_null(spark):
    rows = spark.createDataFrame([(None, "x"), (2**60, "a b c d e"), (2**60 + 1, "f g h i j")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in jaccard_join.link_similar(rows).collect() if r.doc_id}
    assert found == {(2**60, 2**60), (2**60 + 1, 2**60 + 1)}


def test_personal_data_of_odd_rows(docs):
    assert personal_data.find_personal_data(docs).where("size(spans) > 0").isEmpty()


def test_quotes_lead_to_the_quoted_message(spark):
    # Invented mails.
    mails = [(1, 1, "Shall we meet?"), (2, 2, "> Shall we meet?\nOn Monday."), (3, 3, ">> Shall we meet?\n> On  monday.\nFine."), (4, 4, None)]
    rows = spark.createDataFrame([("s", *m) for m in mails], "subject string, message_id long, sent long, text string")
    found = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.own_text) for r in quote_linking.conversations(rows).collect()}
    assert found == {1: (None, 1, 0, "Shall we meet?"), 2: (1, 1, 1, "On Monday."), 3: (2, 1, 2, "Fine."), 4: (None, 4, 0, "")}


def test_quotes_are_searched_in_all_messages_and_levels(spark):
    # Invented mails: another subject, a quoted mail that is missing, and a greeting that two mails share.
    mails = [("Plan", 1, "Shall we meet?"), ("Re: Plan", 2, "> Shall we meet?\nYes."), (None, 3, ">> Shall we meet?\n> Not stored.\nGood."),
             ("a", 4, "Hello"), ("b", 5, "Hello"), ("b", 6, "> Hello\nHi")]
    rows = spark.createDataFrame([(s, i, i, t) for s, i, t in mails], "subject string, message_id long, sent long, text string")
    found = {r.message_id: r.parent_id for r in quote_linking.conversations(rows).collect()}
    assert found == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: 5}


def labelled_keys(spark, n: int = 300):
    """Invented keys behind several words, and commit ids and long names that are none."""
    ids = spark.range(n).select(F.sha1(F.col("id").cast("string")).alias("h"), (F.col("id") % 3).alias("k"))
    coded = F.regexp_replace(F.base64(F.unhex("h")), "=", "")
    word = lambda *words: F.element_at(F.array(*map(F.lit, words)), (F.col("k") + 1).cast("int"))
    row = lambda before, candidate, label: ids.select(F.lit("a.txt").alias("path"), before.alias("before"), candidate.alias("candidate"), F.lit(label).alias("label"))
    names = spark.createDataFrame([("_".join(PICK.choices(secret_scan.NAME_WORDS, k=6)), k % 3) for k in range(n)], "name string, k long")
    names = names.select(F.lit("a.txt").alias("path"), word("token", "secret", "value").alias("before"), F.col("name").alias("candidate"), F.lit(0.0).alias("label"))
    return row(word("commit", "sha", "checksum"), F.col("h"), 0.0).union(row(word("token", "secret", "password"), F.col("h"), 1.0)).union(
        row(word("token", "value", "api_key"), coded, 1.0)).union(names)


def test_repeated_ids_that_quote_each_other_end(spark):
    # Invented mails: the first one comes back later, under the same id, with a quote of its own reply.
    rows = spark.createDataFrame([(None, 1, 1, "shall we meet on monday"), (None, 2, 2, "> shall we meet on monday\nyes at nine"),
                                  (None, 1, 3, "> yes at nine\nfine")], "subject string, message_id long, sent long, text string")
    found = {(r.message_id, r.parent_id, r.conversation_id) for r in quote_linking.conversations(rows).collect()}
    assert found == {(1, None, 1), (2, 1, 1)}


def test_quotes_of_odd_messages(spark):
    """Null ids and repeated rows come back; the mails are invented."""
    mails = [(1, "Shall we meet?"), (2, "> Shall we meet?\nYes."), (2, "> Shall we meet?\nYes."), (None, "> Shall we meet?\nNo."), (None, None)]
    rows = spark.createDataFrame([("s", i, 5 - k if i is None else i, t, "x") for k, (i, t) in enumerate(mails)],
                                 "subject string, message_id long, sent long, text string, depth string")
    found = Counter((r.message_id, r.parent_id, r.depth, r.own_text) for r in quote_linking.conversations(rows).collect())
    assert found == Counter({(1, None, 0, "Shall we meet?"): 1, (2, 1, 1, "Yes."): 2, (None, None, 0, "No."): 1, (None, None, 0, ""): 1})
    assert quote_linking.conversations(rows.limit(0)).isEmpty()


def test_forest_tells_keys_from_commits_and_names(spark):
    """The word in front does not decide alone. All keys are invented."""
    key, coded = "0123456789abcdef" * 2, "wJalrXUtnFEMIK7MDENGbPxRfiCYzzEXkQ3b"
    texts = [f'token = "{key}"', f"commit {key}", f'value = "{coded}"', 'token = "this_is_just_a_long_variable_name"', None]
    files = spark.createDataFrame([(i, None if i % 2 else "a.txt", t, "x") for i, t in enumerate(texts)], "doc_id long, path string, text string, word string")
    known = secret_scan.dictionary(files)
    model = secret_scan.train(labelled_keys(spark), known)
    assert {(r.doc_id, r.candidate) for r in secret_scan.find_secrets(files, model, known).collect()} == {(0, key), (2, coded)}


def test_candidates_without_labels_are_all_reported(spark):
    files = spark.createDataFrame([(1, "a", "token " + "k1" * 12)] * 2, "doc_id long, path string, text string")
    known = secret_scan.dictionary(files)
    model = secret_scan.train(labelled_keys(spark).where("label = 1"), known)
    assert model is None
    assert [r.probability for r in secret_scan.find_secrets(files, model, known).collect()] == [None, None]
    assert secret_scan.find_secrets(files.limit(0), None, secret_scan.dictionary(files.limit(0))).isEmpty()


def test_licenses_come_from_the_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "x"), (3, "a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
            (4, "a/d.py", None), (5, "e.py", "y"), (6, None, "z")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = {r.doc_id: r.license for r in license_scan.file_licenses(files).collect()}
    assert found == {1: "MIT", 2: "Apache-2.0", 3: "Apache-2.0", 4: "MIT", 5: None, 6: None}


def test_licence_texts_and_headers_are_recognised(spark):
    """Whole texts with a title and an owner, and headers in comments above code; owners and code are invented."""
    text = {(kind, name): t for kind, group in (("text", license_texts.TEXTS), ("header", license_texts.HEADERS)) for name, t in group}
    commented = lambda name, mark: "\n".join(mark + line for line in text["header", name].splitlines()) + "\n\nimport os\nvalue = compute(os)\n" * 40
    rows = [(1, "mit/LICENSE", "MIT License\n\nCopyright (c) 2021 Ada Example\n\n" + text["text", "MIT"]), (2, "mit/src/a.py", "x = 1"),
            (3, "bsd/LICENSE.txt", "Copyright 2019 Example Ltd. All rights reserved.\n" + text["text", "BSD-3-Clause"]), (4, "bsd/b.c", ""),
            (5, "mit/c.py", commented("Apache-2.0", "# ")), (6, "d.c", commented("GPL-3.0", " * ")), (None, "mit/e", "y"), (7, "f", "Our license to learn is old."),
            (2, "mit/src/a.py", "x = 1"), (8, "apache/COPYING", text["text", "Apache-2.0"] * 2)]
    files = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, path string, text string, license string")
    found = Counter((r.doc_id, r.license) for r in license_scan.file_licenses(files).collect())
    assert found == Counter({(1, "MIT"): 1, (2, "MIT"): 2, (3, "BSD-3-Clause"): 1, (4, "BSD-3-Clause"): 1, (5, "Apache-2.0"): 1, (6, "GPL-3.0"): 1,
                             (None, "MIT"): 1, (7, None): 1, (8, "Apache-2.0"): 1})
    assert license_scan.file_licenses(files.limit(0)).isEmpty()


def test_likelihood_prefers_word_order_it_has_seen(spark):
    cycle = "north east south west up down left right".split()
    texts = [" ".join(cycle * 40) for _ in range(60)]
    mixed = cycle * 40
    PICK.shuffle(mixed)
    rows = [(i, t) for i, t in enumerate([*texts, " ".join(mixed), None])]
    found = {r.doc_id: r for r in lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].mean_log_probability > found[60].mean_log_probability + 0.3
    assert found[61].n_words == 0 and found[61].mean_log_probability is None


def test_real_texts_are_likelier_than_random_letters_and_shuffled_words(spark):
    """Texts that a small invented grammar makes, next to ones that have its words in no order and to words of random letters."""
    noun, verb = [f"n{w}" for w in VOCABULARY], [f"v{w}" for w in VOCABULARY]
    sentence = lambda: f"the {PICK.choice(noun)} of the {PICK.choice(noun)} will {PICK.choice(verb)} a {PICK.choice(noun)} and {PICK.choice(verb)} it"
    texts = [" ".join(sentence() for _ in range(12)) for _ in range(400)]
    shuffled = [" ".join(PICK.sample(t.split(), len(t.split()))) for t in texts[:20]]
    letters = [" ".join("".join(PICK.choices("abcdefghijklmnopqrstuvwxyz", k=len(w))) for w in t.split()) for t in texts[:20]]
    rows = [(2**60 + i, t) for i, t in enumerate([*texts, *shuffled, *letters])] + [(None, "the end")]
    found = {r.doc_id: r.mean_log_probability for r in lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found.keys() == {i for i, _ in rows}
    mean = lambda start, n: sum(found[2**60 + start + k] for k in range(n)) / n
    assert mean(0, 20) > mean(400, 20) + 0.1 > mean(420, 20) + 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert jaccard_join.link_similar(empty).isEmpty()
    assert quality_rules.judge_quality(empty).isEmpty()
    assert mixing.mix(empty).isEmpty()
    assert sharding.balanced_shards(empty, sharding.equal_text_links(empty)).isEmpty()
    assert personal_data.find_personal_data(empty).isEmpty()
    assert lm_scoring.score_documents(empty).isEmpty()


def test_shards_keep_repeated_rows_and_null_ids(spark):
    """Every row comes back once, equal ones included, with gapless slots and even counts."""
    rows = [(None, "a"), (None, None), (1, "b"), (1, "b"), (1, "b"), (2, "a"), (3, None), (3, "c"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.balanced_shards(docs, sharding.equal_text_links(docs), 4).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [2, 2, 2, 3]
    assert all(v == list(range(len(v))) for v in slots.values())


def test_texts_with_common_lines_come_to_one_shard(spark, tmp_path):
    """Invented texts: forty subjects with a line of their own, each in five pairs of texts that share another line."""
    line = lambda *words: " ".join(map(str, words)) + " in a line that is long enough to count"
    rows = [(k, f"{line('subject', k % 40)}\n{line('pair', k % 200)}\n{k}") for k in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    placed = queries.document_shards(spark, str(tmp_path)).collect()
    held = Counter((r.doc_id % 40, r.shard) for r in placed)
    most = sum(max(n for (subject, _), n in held.items() if subject == s) for s in range(40))
    assert set(Counter(r.shard for r in placed).values()) == {25} and most > 240


def test_rounds_of_moves_between_shards_run_few_tasks(spark):
    ids = spark.range(80).withColumnRenamed("id", "doc_id")
    links = ids.withColumn("key", F.explode(F.array(F.col("doc_id") % 20, 1000 + F.col("doc_id") % 10)))
    settings = {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    spark.sparkContext.setJobGroup("moves", "moves between shards")
    try:
        placed = sharding.propagate(sharding.shared_keys(links), 2, 40).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("moves") for s in tracker.getJobInfo(job).stageIds}
    # The shuffle files of every task stay on disk while the rounds go on.
    assert len(placed) == 80 and sum(i.numCompletedTasks for s in stages if (i := tracker.getStageInfo(s))) < 650
