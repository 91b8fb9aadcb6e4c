"""BPE encoding against the tokenizer library itself, on whole texts."""

import hashlib
import random
from functools import lru_cache

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.bpe import PieceEncoder, encoded, token_digests, tokenizer_definition, with_tokens


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition()


@lru_cache
def tokenizer_of(definition):
    return Tokenizer.from_str(definition)


def library(definition, text):
    tokenizer = tokenizer_of(definition)
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return np.asarray(ids, dtype="<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)


# Made-up texts for the test.
ODD = [
    "", " \n\t", "The cat's 12 mats, isn't it?", "áb ́c é", "İstanbul ΑΣ ΑΣ.", "x" * 700, "ß ﬁ ǅ × ÷",
    "<|endoftext|>a<|startoftext|>" + "q" * 300, "\x00\x01 \x1c a\x1cb x", "''s''t!'s", "你好" * 200, "👩‍👧" * 90 + "é" * 150,
]


def test_odd_texts_encode_as_the_library_does(definition):
    own = PieceEncoder(definition)
    for text in ODD:
        ids = own.encode(text)
        assert (ids, own.decode(ids)) == library(definition, text), text[:40]


@pytest.mark.parametrize("leaf", [4, 16, 128])
def test_joined_halves_equal_one_encoding_of_a_long_run(definition, leaf):
    own, rng = PieceEncoder(definition, leaf=leaf), random.Random(leaf)
    for alphabet in (list("etaoinshrdlu"), ["the", "ing", "aa", "ab", "tion", "er"], ["é", "t", "漢", "h", "e"]):
        for length in (leaf + 1, 3 * leaf, 999):
            for _ in range(15):
                text = "".join(rng.choice(alphabet) for _ in range(length))
                assert own.encode(text) == library(definition, text)[0]


def test_documents_keep_rows_and_columns(spark, definition):
    rows = [(1, "Same text", "x"), (1, "Same text", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    out = with_tokens(docs, definition)
    assert out.columns == docs.columns and out.count() == 4
    digests = sorted(token_digests(docs, definition).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert [r.n_tokens for r in digests] == [2, 2, 0, 0]
    assert digests[2].ids_sha256 == hashlib.sha256(b"").hexdigest()
    ids, text = library(definition, "Same text")
    assert digests[0].ids_sha256 == hashlib.sha256(ids).hexdigest()
    assert digests[0].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_digests(docs.limit(0), definition).count() == 0


def test_few_texts_are_decoded_at_once(definition):
    own = PieceEncoder(definition)
    # Made-up texts, with one null.
    texts = [None, *(f"text number {i}" for i in range(1000))]
    out = list(encoded(iter([pd.Series(texts), pd.Series([], dtype=object)]), own))
    assert max(map(len, out)) * 3 < len(texts)
    assert pd.concat(out)["ids"].tolist() == [own.encode(t) for t in texts]
