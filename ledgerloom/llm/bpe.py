"""BPE encoding and decoding of whole texts of any length.

A text is cut at ASCII blanks, which no token crosses, and each distinct piece
is encoded once per process.  A long piece without a blank is encoded as a
tree: both halves on their own, then a growing window around the join until it
agrees with the left and the right half on a token each.  BPE output is
correct exactly when every two neighbouring tokens are, and every pair in the
joined sequence stands in one of the three encodings, so the result equals the
encoding of the whole piece.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.sources.tables import read_table

LEAF_CHARS = 128
#: Pieces that a process remembers, about 30 MB.
TABLE_PIECES = 100_000
#: Texts whose ids and decoded text a task holds at once.
TEXTS = 256
#: Letters that lower-casing and Unicode composition treat one by one, and a mark after them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([^A-Za-z0-9\\s'\x7f-\U0010ffff]*)")


class PieceEncoder:
    """Encodes with one tokenizer definition and remembers the pieces it has seen.

    The definition must be a BPE model whose pre-tokenizer drops white space
    and which has no decoder, so that decoding joins token strings by spaces.
    """

    def __init__(self, definition: str, leaf: int = LEAF_CHARS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf = leaf
        parts = json.loads(definition)
        self.suffix = parts["model"].get("end_of_word_suffix") or ""
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.names = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        if parts.get("decoder") or self._whole("a b").ids != self._whole("a").ids + self._whole("b").ids:
            raise ValueError("the tokenizer must drop white space and have no decoder")
        #: How the pre-tokenizer spells each plain letter in its byte alphabet.
        self.spelling = {ord(c): self._runs(c)[0] for c in map(chr, [*range(65, 91), *range(97, 123), *range(192, 256)]) if _PLAIN.fullmatch(c)}
        #: Of each piece, its ids as little-endian 32-bit numbers.
        self.ids: dict[bytes, bytes] = {}

    def _whole(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _runs(self, text: str) -> list[str]:
        """The runs that the tokenizer encodes on their own, in its byte alphabet."""
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return [run for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def encode_run(self, run: str) -> list[int]:
        """Ids of one run that the pre-tokenizer leaves unsplit, in its byte alphabet."""
        return [token for token, _, _ in self._tree(run, 0, len(run))]

    def _spans(self, run: str, start: int, end: int) -> list[tuple[int, int, int]]:
        """(id, start, end) of each token of run[start:end], encoded on its own."""
        out, at = [], start
        tokens = self.tokenizer.model.tokenize(run[start:end])
        for i, token in enumerate(tokens):
            size = len(token.value) - (len(self.suffix) if i == len(tokens) - 1 else 0)
            out.append((token.id, at, at + size))
            at += size
        return out

    def _tree(self, run: str, start: int, end: int) -> list[tuple[int, int, int]]:
        if end - start <= self.leaf:
            return self._spans(run, start, end)
        middle = (start + end) // 2
        left, right = self._tree(run, start, middle), self._tree(run, middle, end)
        # The last token of a half or window that stops short carries the end-of-word mark.
        keep_left = {span: i for i, span in enumerate(left[:-1])}
        keep_right = {span: i for i, span in enumerate(right)}
        width = 16
        while middle - width > start or middle + width < end:
            a, b = max(start, middle - width), min(end, middle + width)
            window = self._spans(run, a, b)
            inner = window if b == end else window[:-1]
            first = next((i for i, span in enumerate(inner) if span in keep_left), None)
            last = next((i for i, span in reversed(list(enumerate(inner))) if span in keep_right), None)
            if first is not None and last is not None and first < last:
                return left[: keep_left[inner[first]]] + inner[first:last] + right[keep_right[inner[last]] :]
            width *= 2
        return self._spans(run, start, end)

    @lru_cache(maxsize=1024)
    def _mark(self, mark: str) -> bytes:
        return _packed(self._whole(mark).ids)

    def _piece(self, text: str) -> bytes:
        if len(text) <= self.leaf:
            plain = _PLAIN.fullmatch(text)
            if plain:
                run = plain[1].translate(self.spelling)
                return _packed([t.id for t in self.tokenizer.model.tokenize(run)]) + self._mark(plain[2])
        elif not any(s in text for s in self.special):
            return _packed([i for run in self._runs(text) for i in self.encode_run(run)])
        return _packed(self._whole(text).ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        pieces = (text or "").encode("utf-8", "replace").split()
        try:
            return b"".join(map(self.ids.__getitem__, pieces))
        except KeyError:
            if len(self.ids) > TABLE_PIECES:
                self.ids.clear()
            for piece in {p for p in pieces if p not in self.ids}:
                self.ids[piece] = self._piece(piece.decode("utf-8"))
            return b"".join(map(self.ids.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text that ids decode to, special tokens included."""
        numbers = array("I", ids)
        return b" ".join(map(self.names.__getitem__, numbers)).decode("utf-8", "replace")


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """The process's own encoder of a definition, kept between tasks."""
    return PieceEncoder(definition)


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded(batches: Iterable[pd.Series], own: PieceEncoder) -> Iterator[pd.DataFrame]:
    """Ids of all texts and what they decode to, in order, for few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            ids = [own.encode(t) for t in batch.iloc[at : at + TEXTS]]
            yield pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]})


def with_tokens(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add ``tokens``: struct of ``ids`` (binary, little-endian 32-bit) and ``decoded``.

    All rows and other columns stay as they are; a column named ``tokens`` is
    replaced.  A null, empty or blank text has no ids and decodes to ''.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("ids binary, decoded string")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return encoded(batches, encoder(shared.value))

    return docs.withColumn("tokens", tokens(F.col(text)))


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of its ids and of its decoded text."""
    tokens = with_tokens(docs.select("doc_id", "text"), definition)
    return tokens.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("tokens.ids"), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document under the word-level BPE vocabulary."""
    return token_digests(read_table(spark, root, "documents"), tokenizer_definition())
