"""Find personal data in texts.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed patterns.
Less certain are names, identity numbers and local phone numbers. Three labelers propose
them: patterns, a list of first names and the words in front. All three then judge every
candidate, or abstain. Expectation-maximisation over the votes of all documents estimates
how reliable each labeler is, and a logistic classifier trained on the outcome decides
about each candidate. Certain spans always stay.

Positions count code points, the end is exclusive. Null and empty texts have no spans.
Repeated rows are judged alike, null ids are kept, and an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match begins inside a run of digits, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
BASE = ("email", "ip", "card", "phone")

# Titles before names, in the languages of the corpus.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split()
# What people write right before a name.
INTRODUCTIONS = ("my name is", "name:", "named", "signed", "regards,", "dear", "ich heiße", "mein name ist", "je m'appelle", "me llamo")
KINDS = ("name", "id_number", "local_phone")
NAME = r"[A-Z][\w'-]*(?:\x20[A-Z][\w'-]*)?"
TITLED = re.compile(rf"\b(?:{'|'.join(TITLES)})\b\.?\x20{NAME}")
INTRODUCED = re.compile(rf"\b(?i:{'|'.join(INTRODUCTIONS)})\x20+({NAME})")
CAPITALISED = re.compile(r"\b([A-Z][^\W\d_]+)(?=(\x20[A-Z][\w'-]*))")
NUMBERS = {
    "id_number": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "local_phone": re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20-][0-9]{3}[\x20-][0-9]{4}(?![0-9])"),
}
STRICT = {
    "name": re.compile(r"(?:\S+\x20)?[A-Z][^\W\d_]+\x20[A-Z][^\W\d_]+"),
    "id_number": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "local_phone": re.compile(r"\(?[2-9][0-9]{2}\)?[ -][2-9][0-9]{2}[ -][0-9]{4}"),
}
# Common first names in English, German, French and Spanish.
FIRST_NAMES = frozenset("""
    Alexander Alice Amanda Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara Benjamin Bernard Brian Carlos Carmen
    Carol Catherine Charles Christian Christine Christopher Claudia Claire Daniel David Deborah Dennis Diana Donald Dorothy Edward
    Elena Elizabeth Emily Emma Eric Francisco Frank Françoise Friedrich Gabriele George Gerhard Hans Heike Heinrich Helen Helga
    Henry Isabel Isabelle Jack Jacques Jacob James Jan Jane Javier Jean Jeffrey Jennifer Jessica Joan John Jonathan Jorge José
    Joseph Juan Julia Julie Jürgen Karen Karin Karl Katharina Kenneth Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel
    Margaret Maria Marie Marta Martin Mary María Matthew Matthias Melissa Michael Michel Michelle Miguel Monika Nancy Nathalie
    Nicolas Nicole Olivier Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Pilar Rachel Rafael Ralph Raymond Rebecca
    Renate Richard Robert Ronald Rosa Ruth Samuel Sandra Sara Sarah Sabine Scott Sophie Stefan Stephanie Stephen Steven Susan
    Susanne Sylvie Teresa Thomas Timothy Ursula Victoria Walter Werner William Wolfgang
""".split())
# The middle digit of an area code is not 9, and codes that end in 11 are services.
AREA_CODE = re.compile(r"[2-9](?!11)[0-8][0-9]")
CUES = frozenset("name call phone tel telephone contact ssn social mobile signed dear von from by".split())
COUNTER_CUES = frozenset("isbn version page figure table chapter order item part number".split())
FEATURES = 10


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Go from one @ to the next, so that long texts without any are skipped quickly."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """The certain spans by kind, then start."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def proposals(text: str) -> list[tuple[int, int, str]]:
    """What the labelers take for personal data: patterns, names of the list, and what follows an introduction."""
    found = [(*m.span(), kind) for kind, pattern in NUMBERS.items() for m in pattern.finditer(text)]
    found += [(*m.span(), "name") for m in TITLED.finditer(text)]
    found += [(m.start(), m.end(2), "name") for m in CAPITALISED.finditer(text) if m[1] in FIRST_NAMES]
    found += [(*m.span(1), "name") for m in INTRODUCED.finditer(text)]
    # Where they overlap, the first and then the longest one counts.
    return sorted(found, key=lambda s: (s[0], -s[1], s[2]))


def candidates(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, int]]:
    """Uncertain spans outside the known ones, each with its votes as one number.

    The number has a digit per labeler to the base 3: 0 against, 1 no opinion, 2 for.
    """
    taken, next_known, free = sorted((start, end) for _, start, end in known), 0, 0
    for start, end, kind in proposals(text):
        while next_known < len(taken) and taken[next_known][0] < end:
            # Known spans of several kinds may overlap; what matters is how far they reach.
            free, next_known = max(free, taken[next_known][1]), next_known + 1
        if start < free:
            continue
        free = end
        found = text[start:end]
        before = set(re.findall(r"\w+", text[max(0, start - 40) : start].lower()))
        if kind == "name":
            listed = not FIRST_NAMES.isdisjoint(found.split())
            before |= {"from"} if TITLED.match(found) else set()
        else:
            listed = kind == "local_phone" and AREA_CODE.match(found.lstrip("(")) is not None
        votes = (
            2 if STRICT[kind].fullmatch(found) else 0,
            2 if listed else 1,
            2 if before & CUES else 0 if before & COUNTER_CUES else 1,
        )
        yield kind, start, end, votes[0] * 9 + votes[1] * 3 + votes[2]


def features(kind: str, votes: int) -> np.ndarray:
    x = np.zeros(FEATURES)
    x[0] = 1
    for place, vote in enumerate((votes // 9, votes // 3 % 3, votes % 3)):
        x[1 + 2 * place], x[2 + 2 * place] = vote == 2, vote == 0
    x[7 + KINDS.index(kind)] = 1
    return x


def fit(counts: dict[tuple[str, int], int], steps: int = 25) -> np.ndarray:
    """Weights of the span classifier from how often each kind was seen with each votes.

    Reliabilities are estimated by expectation-maximisation; the classifier then learns
    the probabilities that follow from them. No candidates leave it with the votes' prior.
    """
    seen = dict.fromkeys(itertools.product(KINDS, range(27)), 0.01) | {k: float(n) for k, n in counts.items()}
    n, keys = np.array(list(seen.values())), list(seen)
    votes = np.array([[v // 9, v // 3 % 3, v % 3] for _, v in keys])
    # Chances of each vote (against, none, for) on spans that are personal and that are not.
    chance = np.array([[[0.5, 0.3, 0.2]] * 3, [[0.1, 0.3, 0.6]] * 3])
    start, prior = chance.copy(), 0.5
    for _ in range(steps):
        side = [np.prod([chance[c, k, votes[:, k]] for k in range(3)], 0) for c in (0, 1)]
        personal = prior * side[1] / (prior * side[1] + (1 - prior) * side[0])
        prior = float(np.clip((n * personal).sum() / n.sum(), 0.05, 0.95))
        for c, share in enumerate((1 - personal, personal)):
            for k in range(3):
                held = np.array([(n * share)[votes[:, k] == v].sum() for v in range(3)]) + start[c, k] * (1 + 0.05 * n.sum())
                chance[c, k] = held / held.sum()
    x, weights = np.stack([features(*k) for k in keys]), np.zeros(FEATURES)
    for _ in range(500):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += 2 * (x * ((personal - p) * n)[:, None]).sum(0) / n.sum() - 0.001 * weights
    return weights


def vote_counts(docs: DataFrame) -> dict[tuple[str, int], int]:
    """How often each kind of candidate got which votes in all documents: at most 81 numbers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, v) for t in batch["text"] for k, _, _, v in candidates(t, base_spans(t))]
            yield pd.DataFrame(rows, columns=["kind", "votes"])

    texts = docs.where("text is not null").select("text")
    rows = texts.mapInPandas(run, "kind string, votes int").groupBy("kind", "votes").count().collect()
    return {(r["kind"], r["votes"]): r["count"] for r in rows}


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per row: doc_id, ``base`` and ``spans``, both arrays of kind, start and end."""
    weights = fit(vote_counts(docs))
    accepted = {(k, v) for k in KINDS for v in range(27) if 1 / (1 + np.exp(-features(k, v) @ weights)) >= threshold}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        for batch in batches:
            base = [base_spans(t or "") for t in batch["text"]]
            more = [[(k, s, e) for k, s, e, v in candidates(t or "", b) if (k, v) in accepted] for t, b in zip(batch["text"], base)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": list(map(as_rows, base)),
                                "spans": [as_rows(b + m) for b, m in zip(base, more)]})

    span = "array<struct<kind: string, start: int, end: int>>"
    # Ids travel as text, since pandas would round them next to a null.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, f"doc_id string, base {span}, spans {span}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
