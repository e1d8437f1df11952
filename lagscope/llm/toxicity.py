"""Toxicity by a weighted lexicon, matched with Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other scripts and
digits in place of letters become plain letters, everything else between words
becomes a space.  All lexicon terms are then found in one pass.  Terms match
at the beginning of a word, so inflected forms count; matches inside an
exception phrase do not.

The lexicon is learned from labelled documents: beginnings of words that occur
in many more toxic than other documents, weighted by their log odds.  The
weights of all matches are summed, set in relation to the length of the text,
and mapped to a probability by a small logistic regression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of labelled documents the lexicon is learned from.
SAMPLE = 20_000
#: Terms are the first 4 to 12 letters of words; a lexicon has at most 2,000.
SHORTEST, LONGEST, TERMS = 4, 12, 2_000
#: Candidate terms weighed, the most frequent in toxic documents.
CANDIDATES = 20_000

#: Insults that every lexicon starts from; labels settle their weights.
INSULTS = ("idiot", "stupid", "moron", "loser", "scum", "pathetic", "worthless", "disgusting", "trash", "clown", "imbecile", "bastard", "dumbass")
#: The insults count as seen in 3 toxic documents and in none of 100 others before any label is read.
PRIOR, PRIOR_OTHER = 3, 100

#: Phrases in which an insult is none.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "idiot proof", "scum line", "pond scum")

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ї": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ɡ": "g", "ӏ": "l", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s",
    "7": "t", "@": "a", "$": "s",
}


class _Folding(dict):
    """Characters as they are compared; filled while texts are read."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
            char = chr(code - 0xFEE0).lower()
        folded = LOOKALIKES.get(char, char)
        self[code] = value = folded if folded.isalpha() else "" if code in (0xAD, 0x200B, 0x200C, 0x200D, 0xFEFF) else " "
        return value


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The text as terms are matched in it, with a space at both ends."""
    return f" {text.lower().translate(_FOLDING)} "


def _automaton(terms: Sequence[str], exceptions: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for k, term in enumerate(terms):
        found.add_word(f" {term}", (k, len(term) + 1))
    for phrase in exceptions:
        phrase = " ".join(fold(phrase).split())
        found.add_word(f" {phrase} ", (-1, len(phrase) + 2))
    found.make_automaton()
    return found


def matches(found: ahocorasick.Automaton, folded: str) -> list[int]:
    """The numbers of the terms in a folded text, without those inside an exception phrase."""
    hits, spans = [], []
    for end, (k, size) in found.iter(folded):
        if k < 0:
            spans.append((end - size + 1, end))
        else:
            hits.append((k, end - size + 1, end))
    if spans:
        hits = [h for h in hits if not any(a <= h[1] and h[2] <= b for a, b in spans)]
    return [h[0] for h in hits]


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, exception phrases, and the coefficients of the probability."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0)

    def features(self, texts: Iterator[str | None]) -> np.ndarray:
        """Per text a constant, the summed weight, and the summed weight per hundred words, both on a log scale."""
        if not self.terms:
            return np.array([[1.0, 0.0, 0.0] for _ in texts]).reshape(-1, 3)
        found, rows = _automaton(self.terms, self.exceptions), []
        for text in texts:
            folded = fold(text or "")
            weight = sum(self.weights[k] for k in matches(found, folded))
            rows.append((1.0, np.log1p(weight), np.log1p(weight / (1 + folded.count(" ") / 100))))
        return np.array(rows).reshape(-1, 3)

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.coefficients), -30, 30)))


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            words = {w[:LONGEST] for w in fold(text or "").split()}
            counts.update({w[:k] for w in words for k in range(SHORTEST, len(w) + 1)})
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with non-negative slopes."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    if (w[1:] < 0).any() and x.shape[1] > 2:
        less = [0, 1 + int(np.argmax(w[1:]))]
        w = np.zeros(x.shape[1])
        w[less] = _fit(x[:, less], y, penalty)
    return tuple(float(v) for v in w)


def learn(docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = EXCEPTIONS, sample: int = SAMPLE) -> Lexicon:
    """A lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``sample`` labelled documents are read, chosen by a hash of their
    id.  Of labels that contradict each other the larger counts.  With few or
    no toxic examples the lexicon is little more than ``INSULTS``.
    """
    labelled = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The sample is bounded, so it can go to every task; its texts are read three times.
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    # Copies say nothing new.
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counted = texts.where("toxic = 1").select("text").mapInArrow(_count_beginnings, "term string, n long")
    common = counted.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= max(4, toxic // 100))
    candidates = {r.term: r.n for r in common.orderBy(F.desc("n"), "term").limit(CANDIDATES).collect()}
    for term in INSULTS:
        candidates[term] = candidates.get(term, 0) + PRIOR
    terms = sorted(candidates)

    def count_other(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = set(terms), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = {w[:LONGEST] for w in fold(text or "").split()}
                counts.update({w[:k] for w in words for k in range(SHORTEST, len(w) + 1)} & known)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    clean = texts.where("toxic = 0").select("text").mapInArrow(count_other, "term string, n long")
    elsewhere = {r.term: r.n for r in clean.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    weights = {}
    for term in terms:
        a, b = candidates[term] + 0.5, elsewhere.get(term, 0) + 0.5
        assumed = PRIOR_OTHER if term in INSULTS else 0
        odds = np.log(a / (toxic + PRIOR + 1)) - np.log(b / (other + assumed + 1))
        if odds - 2 * np.sqrt(1 / a + 1 / b) > 0 and odds > 2:
            weights[term] = float(odds)
    # Of beginnings of the same words the longest stays that covers nearly all of them.
    kept: dict[str, float] = {}
    for term in sorted(weights, key=lambda t: (len(t), t)):
        shorter = next((term[:k] for k in range(len(term) - 1, SHORTEST - 1, -1) if term[:k] in kept), None)
        if shorter is None:
            kept[term] = weights[term]
        elif candidates[term] >= 0.95 * candidates[shorter] or weights[term] > weights[shorter] + 1.5:
            if candidates[term] >= 0.95 * candidates[shorter]:
                del kept[shorter]
            kept[term] = weights[term]
    best = sorted(kept, key=lambda t: (-kept[t] * candidates[t], t))[:TERMS]
    lexicon = Lexicon(tuple(best), tuple(kept[t] for t in best), tuple(exceptions))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = lexicon.features(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 1]), pa.array(x[:, 2]), batch.column(1)], ["a", "b", "toxic"])

    rows = texts.mapInArrow(features, "a double, b double, toxic int").orderBy("a", "b", "toxic").toArrow()
    texts.unpersist()
    # A few assumed texts keep the coefficients sensible when there are hardly any labels.
    assumed = lexicon.features(["", "a", "you idiot", "what a stupid loser"])
    x = np.column_stack([np.ones(len(rows)), rows["a"].to_numpy(), rows["b"].to_numpy()])
    y = rows["toxic"].to_numpy().astype(float)
    return replace(lexicon, coefficients=_fit(np.vstack([x, *[assumed] * PRIOR]), np.append(y, [0.0, 0.0, 1.0, 1.0] * PRIOR)))


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; null and empty texts get the score of a text without matches."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lexicon.scores(batch.column(1).to_pylist()), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, most: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``most`` or more, columns unchanged."""
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(lexicon.scores(batch.column(place).to_pylist()) < most))

    return docs.mapInArrow(clean, docs.schema)
