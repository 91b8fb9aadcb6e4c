"""Similarity groups and repeated passages against brute force on small made-up texts."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import similarity
from ledgerloom.llm.repeats import without_repeats
from ledgerloom.llm.similarity import signatures, signed, similar_groups
from ledgerloom.llm.suffixes import repeated_starts, sorted_strings, starts_found_in
from ledgerloom.llm.words import shingle_set


def shingles_of(text, k):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def groups_of(rows, k, percent):
    sets, root = [shingles_of(text, k) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return sorted((d, len(s), min(rows[j][0] for j in range(len(rows)) if root[j] == root[i])) for i, ((d, _), s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("k, percent", [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, k, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(100, None), (101, ""), (102, " \n"), (103, "one two"), (104, "One  TWO"), (105, "one two three four five")]
    # Made-up near copies: chains of edited texts, some just above and some just below the threshold.
    for group in range(12):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 25)):
            if rng.random() < 0.3:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows) + 200, " ".join(text)))
    rng.shuffle(rows)
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), k, percent)
    assert sorted(map(tuple, got.collect())) == groups_of(rows, k, percent)


@pytest.mark.parametrize("changes", [3, 1])
def test_copies_in_a_large_group_are_linked_to_each_other(spark, monkeypatch, changes):
    monkeypatch.setattr(similarity, "BLOCK", 8)
    rng = random.Random(3)
    first = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(first))]
    # Made-up families: their texts are close to each other, and mostly too far from the first text and other families.
    for _ in range(40):
        changed = rng.sample(range(150), changes)
        text = [f"x{rng.random()}" if i in changed else word for i, word in enumerate(first)]
        for _ in range(3):
            text = list(text)
            text[rng.randrange(150)] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(text)))
    rng.shuffle(rows)
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert sorted(map(tuple, got.collect())) == groups_of(rows, 4, 85)


def test_texts_with_missing_or_repeated_numbers_are_linked(spark):
    def text(name, *edits):
        return " ".join(f"{name}{'x' if i in edits else ''}{i}" for i in range(200))

    # Made-up chain: the first and the last text are only similar to the one between them, which has no number.
    rows = [(1, text("a")), (None, text("a", 20, 40, 60)), (None, text("a", 20, 40, 60)), (3, text("a", 20, 40, 60, 80, 100, 120))]
    want = [(1, 1), (3, 1), (None, 1), (None, 1)]
    for i in range(10, 50, 2):
        rows += [(i, text(f"other{i}-")), (i, text(f"b{i}-")), (i, text(f"other{i}+")), (i + 1, text(f"b{i}-", 50))]
        want += [(i, i)] * 3 + [(i + 1, i)]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted(want, key=str)


def test_similar_sets_share_a_signature():
    rng = random.Random(9)
    for percent in (80, 85):
        for n in [*range(1, 40), 97, 400, 600, 1100, 1500, 3001]:
            a = [f"s{rng.random()}" for _ in range(n)]
            size = n * 100 // percent
            for total in {n, (n + size) // 2, size}:
                # b keeps as few of a's shingles as the threshold allows.
                common = next(c for c in range(n + 1) if 100 * c >= percent * (n + total - c) or c == n)
                if 100 * common < percent * (n + total - common):
                    continue
                b = a[:common] + [f"t{rng.random()}" for _ in range(total - common)]
                sets = [shingle_set(" ".join(x), 1) for x in (a, b)]
                assert set(signatures(sets[0], percent)) & set(signatures(sets[1], percent)), (n, total)


def test_signatures_of_few_texts_are_held_at_once():
    # Made-up texts, all different.
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}-{j}" for j in range(200)) for i in range(2000)]})
    out = list(signed(iter([texts]), 5, 80))
    assert max(map(len, out)) * 5 < sum(map(len, out))
    assert len({node for batch in out for node in batch["node"].to_pylist()}) == 2000


def test_repeated_strings_match_counting():
    rng = random.Random(1)
    for _ in range(150):
        depth, letters = rng.choice([3, 8, 9, 20]), rng.choice([b"ab", b"abc\x00\xf4", b"a"])
        strings = [bytes(rng.choice(letters) for _ in range(depth + rng.randint(0, 40))) for _ in range(rng.randint(2, 12))]
        parts = [[s[i : i + depth] for i in range(len(s) - depth + 1)] for s in strings]
        counts = Counter(p for own in parts for p in own)
        assert [f.tolist() for f in repeated_starts(strings, depth)] == [[counts[p] > 1 for p in own] for own in parts]
        other = {p for own in parts[1:] for p in own}
        assert starts_found_in(strings[:1], sorted_strings(strings[1:], depth), depth)[0].tolist() == [p in other for p in parts[0]]


def test_long_strings_are_compared_in_few_steps():
    data = random.Random(2).randbytes(600_000).replace(b"\xff", b"\xfe")
    began = time.process_time()
    flags = repeated_starts([data + data[:300]], 200)[0]
    assert time.process_time() - began < 5
    assert np.flatnonzero(flags).tolist() == [*range(101), *range(len(data), len(data) + 101)]


def test_passages_go_wherever_they_stand(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghié") for _ in range(rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(60), text(45), "x" * 450]
    # Made-up texts that share passages at different places, with copies, one null and one empty.
    texts = [text(rng.randint(0, 80)) + rng.choice(shared) + text(rng.randint(0, 80)) for _ in range(40)]
    texts += texts[:3] + [None, "", text(20), "y" * 230, shared[0][:199]]
    data = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    want = []
    for number, b in enumerate(data):
        gone = [False] * len(b)
        for i in range(len(b) - 199):
            if counts[b[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        want.append((number, len(b), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "text as kept", "'own' as text_id", "'own' as cut", "'own' as marks", "'own' as given_0")
    out = without_repeats(docs).collect()
    assert {(r.text_id, r.cut, r.marks, r.given_0) for r in out} == {("own",) * 4}
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in out) == want
    assert without_repeats(docs.limit(0)).count() == 0
