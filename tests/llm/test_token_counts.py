"""Token counts against the libraries themselves; all texts are made up for the tests."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lagscope.llm.token_counts import token_counts

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def library_count(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def texts():
    rng = random.Random(8)
    bits = ["Hello", " world", "  ", "\n\n ", "\t", "don't", "1234567", "été", "漢字", "🙂", "...", " <|endoftext|>", "<|endoftext|>", "é", "Wort", " über"]
    mixed = ["".join(rng.choices(bits, k=k)) for k in (1, 30, 400, 3000)]
    runs = ["ab" * 3000, " " * 5000 + "x", "z" + "\n" * 4000, "<|endoftext|>" * 400, "word " * 2000 + "q" * 2500 + " end" * 900]
    return [None, "", " ", *mixed, *runs, mixed[-1]]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_those_of_the_whole_text(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    count = library_count(path)
    rows = [(i, text, "clash") for i, text in enumerate(texts())] + [(None, "a b", None), (3, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = token_counts(docs, path, limit=20, chunk=256, overlap=32).collect()
    expected = [(i, len((t or "").encode()), count(t or ""), count(t or "") > 20) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_no_documents_and_very_long_ones(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
    rng = random.Random(3)
    long = " ".join("".join(rng.choices("abcdefg", k=rng.randint(1, 9))) for _ in range(60_000))
    found = token_counts(spark.createDataFrame([(1, long), (2, long)], "doc_id long, text string"), path).collect()
    assert [r.n_tokens for r in found] == [library_count(path)(long)] * 2
