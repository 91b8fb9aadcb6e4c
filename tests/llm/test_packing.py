"""Packed rows give back every document's tokens, and packing is best-fit decreasing."""

import random

import numpy as np

from ledgerloom.llm.bpe import encoder, tokenizer_definition
from ledgerloom.llm.packing import best_fit_decreasing, packed_rows


def test_matches_a_plain_best_fit_decreasing():
    rng = random.Random(5)
    for _ in range(60):
        capacity = rng.randint(1, 60)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))]
        free: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in range(len(free)) if free[r] >= length]
            row = min(fits, key=lambda r: free[r], default=None)
            if row is None:
                row = len(free)
                free.append(capacity)
            free[row] -= length
        got = best_fit_decreasing(lengths, capacity)
        assert sorted(i for row in got for i in row) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in row) <= capacity for row in got)
        # Rows with equal room are interchangeable, so their fill is compared, not their members.
        assert sorted(sum(lengths[i] for i in row) for row in got) == sorted(capacity - f for f in free)


def test_round_trip_with_split_documents(spark):
    definition = tokenizer_definition()
    # Made-up documents: long, empty, null and repeated ones.
    rows = [(i, " ".join(["word", "fun", "sea"] * (7 * i))) for i in range(12)] + [(50, None), (51, ""), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = packed_rows(docs.withColumn("ids", docs.doc_id), definition, row_tokens=32).collect()
    parts = []
    for row in out:
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == len(positions) == 32 and row.cumulative_lengths[0] == 0
        for i, (a, b) in enumerate(zip(row.cumulative_lengths, row.cumulative_lengths[1:])):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.append((row.doc_ids[i], row.doc_offsets[i], ids[a:b].tolist()))
        assert not ids[row.cumulative_lengths[-1] :].any()
    own = encoder(definition)
    want = [(d, at, np.frombuffer(own.encode(t), "<u4")[at : at + 32].tolist()) for d, t in rows for at in range(0, len(own.encode(t)) // 4, 32)]
    assert sorted(parts) == sorted(want)
    assert packed_rows(docs.limit(0), definition).count() == 0
