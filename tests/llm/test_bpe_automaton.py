"""The token automaton against the tokenizers library and against plain merging."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from grantlens.llm import bpe_automaton
from grantlens.llm.bpe_automaton import TokenAutomaton, byte_letters

ODD = [
    "",
    " ",
    "\n\n  a",
    "aaaaaaaaaaaaaaaaaaaaaaaa " * 3,
    "<|endoftext|>",
    "x<|endoftext|><|endoftext|> y",
    "It's we'll  DON'T 12345 ½ ²",
    "naïve Ärger 日本語 \U0001f600 é   x\x00\x1c",
    "a \x1c\x1c b\x85\xa0 c ªµº²³¹¼ \u0250ɏ\u3000x 's'T",
    "-" * 3000 + "=" * 777,
    "thethethethe" * 50,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition(path):
    with open(path, encoding="utf-8") as f:
        return f.read()


def test_encoding_matches_the_library(path, definition):
    library, own = Tokenizer.from_file(path), TokenAutomaton.from_json(definition)
    rng = random.Random(1)
    letters = "etaoin shrdlu ETA.,'\n\t 0123 éßñ²\xa0"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(2000)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == want
        assert own.decode(want) == library.decode(want, skip_special_tokens=False) == text


def test_any_merge_order_matches_plain_merging():
    rng = random.Random(5)
    letters = byte_letters()
    for _ in range(60):
        vocabulary = {letter: i for i, letter in enumerate(letters)}
        merges = []
        while len(merges) < 12:
            pool = ["a", "b", "c"] + [a + b for a, b in merges]
            pair = (rng.choice(pool), rng.choice(pool))
            if pair[0] + pair[1] not in vocabulary and len(pair[0] + pair[1]) < 9:
                merges.append(pair)
                vocabulary[pair[0] + pair[1]] = len(vocabulary)
        own = TokenAutomaton(vocabulary, merges, {})
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randrange(1, 14)))
            parts = list(word)
            for a, b in merges:
                i = 0
                while i + 1 < len(parts):
                    if (parts[i], parts[i + 1]) == (a, b):
                        parts[i : i + 2] = [a + b]
                    i += 1
            assert own.encode_word(word.encode()) == tuple(vocabulary[p] for p in parts), (merges, word)


def test_round_trip_of_a_table(spark, definition):
    rows = [(i, t, "x") for i, t in enumerate([None, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    own = TokenAutomaton.from_json(definition)
    got = {r.doc_id: r for r in bpe_automaton.round_trip_digests(docs, definition).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        ids = own.encode(text)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    back = bpe_automaton.decode(bpe_automaton.encode(docs, definition), definition)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t, _ in rows}
    assert bpe_automaton.encode(docs.limit(0), definition).collect() == []
