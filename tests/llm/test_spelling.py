"""Spelling variants against a comparison of all pairs; all words are made up for the tests."""

import random
from collections import Counter

from lagscope.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1 :] or (len(a) == len(b) and a[k + 1 :] == b[k + 1 :]))


def expected(counts):
    rows, forms = {}, {}
    for word, n in counts.items():
        others = sorted((w for w in counts if near(w, word)), key=lambda w: (-counts[w], w))
        forms[word] = others[0] if others and counts[others[0]] >= 5 * n else None
        rows[word] = len(others)
    found = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, forms[word], root, n, rows[word], counts[forms[word]] if forms[word] else None))
    return found


def made_up_words():
    rng = random.Random(12)
    base = ["".join(rng.choices("abcdeéß", k=rng.randint(6, 12))) for _ in range(60)] + ["aabbaabb", "𝒳yzxyz", "aaaaaaa"]
    counts = Counter({word: rng.choice([5, 30, 700]) for word in base})
    for word in base * 4:
        at, letter = rng.randrange(len(word)), rng.choice("abcdeéß𝒴")
        edited = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
        counts[edited] += rng.choice([1, 5, 6, 25, 26, 130])
    return counts | Counter({"chained": 900, "chainedx": 100, "chainedxy": 20})  # a form that has a form


def test_forms_match_all_pairs(spark, monkeypatch):
    counts = made_up_words()
    rows = [(word, "clash") for word, n in counts.items() for _ in range(n)] + [(None, "x")] * 9 + [("", "x")] * 9
    words = spark.createDataFrame(rows, "word string, n string")
    frequent = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    answer = sorted(expected(frequent), key=repr)
    assert sum(r[1] is not None for r in answer) > 20 and any(r[1] != r[2] and r[1] for r in answer)
    assert sorted(map(tuple, spelling.spelling_variants(words).collect()), key=repr) == answer
    # Filters that come in several pieces find the same.
    monkeypatch.setattr(spelling, "PIECE", 50)
    assert sorted(map(tuple, spelling.spelling_variants(words).collect()), key=repr) == answer


def test_very_long_words_and_none(spark):
    long = "ab" * 20_000
    words = spark.createDataFrame([(w,) for w in [long] * 30 + [long[1:]] * 5], "word string")
    assert {(len(r.word), len(r.root), r.n_near) for r in spelling.spelling_variants(words).collect()} == {(40_000, 40_000, 1), (39_999, 40_000, 1)}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_word_runs_keep_accents_as_they_are(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ Été, don't 12x\nSTRASSE_ß"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.word_runs(docs).collect()] == ["ÉtÉ", "Été", "don", "t", "x", "strasse", "ß"]
