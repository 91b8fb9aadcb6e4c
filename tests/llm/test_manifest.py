"""Manifest proofs against trees built in plain Python."""

import random
import zlib
from hashlib import sha256

import pytest

from ledgerloom.llm.manifest import check_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"
H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(digests):
    """The root, and for each leaf the (before, after) digests on its way up."""
    paths, places, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for path, place in zip(paths, places):
            start = place - place % 3
            path.append((level[start:place], level[place + 1 : start + 3]))
        level = [H(*level[i : i + 3]) for i in range(0, len(level), 3)]
        places = [p // 3 for p in places]
    return level[0], paths


def expected(rows):
    order = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    sources = sorted({r[3] for r in rows}, key=order)
    if not rows:
        return []
    trees = []
    for source in sources:
        own = sorted((r[:5] for r in rows if r[3] == source), key=lambda r: (order(r[0]), leaf(*r)))
        trees.append((own, *tree([leaf(*r) for r in own])))
    root, tops = tree([t[1] for t in trees])
    out = []
    for (own, subroot, paths), top in zip(trees, tops):
        for row, path in zip(own, paths):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[1] is not None
            offered = leaf(row[0], row[1].replace("\n", "") if changed else row[1], *row[2:])
            folded = offered
            for before, after in path + top:
                folded = H(*before, folded, *after)
            out.append((row[0], leaf(*row), subroot, root, H(*[d for before, after in path + top for d in before + after]), folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 5}, {"a": 1, "b": 1}, {"a": 100, "b": 1, "B": 3, "é": 9, "": 2, None: 10, "z": 28, "\U0001f600": 4, "￿": 4, "y": 1}])
def test_equals_plain_trees(spark, tmp_path, sizes):
    rng = random.Random(8)
    ids = iter(rng.sample(range(1000), 500))
    rows = [(next(ids), rng.choice(["a\nb", "\n", "é", "", None]), rng.choice(["en", None, ""]), source, rng.choice([1, None]), "own column") for source, n in sizes.items() for _ in range(n)]
    if len(sizes) > 2:  # Made-up odd rows: repeats and missing ids.
        rows += [rows[0]] * 7 + [(None, "x\ny", None, "a", 3, None), (None, None, None, None, None, None)] * 2
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, check_manifest(spark, str(tmp_path)).collect()), key=repr)
    assert got == expected(rows)
