"""Source comparison against a plain recount in Python integers."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from ledgerloom.llm import divergence as module
from ledgerloom.llm.divergence import divergence, skyband

SCHEMA = "doc_id long, text string, lang string, source string, terms string"


def recounted(rows, least, k):
    words = lambda text: re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        counts[lang or "", source or ""].update(words(text))
        seen[lang or ""].update(set(words(text)))
    out = []
    for (lang, source), own in counts.items():
        kept = [w for w, n in seen[lang].items() if n >= least]
        whole = sum((c for (l, _), c in counts.items() if l == lang), Counter())
        share = lambda c, w: 1 + 1000000000 * (c[w] + 2) // (sum(c[x] for x in kept) + 2 * len(kept))
        value = lambda p, q: (p - q) * (p - q) // (p + q)
        pairs = [(-sum(value(share(own, w), share(other, w)) for w in kept), s.encode()) for (l, s), other in counts.items() if l == lang and s != source]
        terms = [(-value(share(own, w), share(whole, w)), w.encode()) for w in kept if own[w] and share(own, w) > share(whole, w)]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
            out += [(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


def test_equals_a_recount(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["a", "Bc", "bC", "é", "É", "zz", "日本", "x1y", "q-r", "under_score", "\U0001f600"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = []
    for i in range(300):
        text = " ".join(rng.choices(vocabulary[i % 5 :], k=rng.randint(0, 40)))
        rows.append((i, text, rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "S3", None]), "own column"))
    # Made-up odd rows: repeats, nulls, a language without common terms, and a source of its own.
    rows += [rows[0]] * 3 + [(None, None, "en", "empty", None), (1, "once", "fr", "s1", ""), (2, "", "fr", "s2", ""), (3, "b " * 3000, "it", "s1", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = recounted(rows, 10, 5)
    assert sorted(map(tuple, divergence(docs, k=5).collect())) == expected
    for name, value in {"PART_BYTES": 16, "COUNTED_TERMS": 50, "SKYBAND_ROWS": 20, "COMPARED_ROWS": 40, "COMPARED_SHARES": 8}.items():
        monkeypatch.setattr(module, name, value)
    assert sorted(map(tuple, divergence(docs, k=5).collect())) == expected
    assert divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_what_fewer_than_k_others_dominate():
    rng = random.Random(5)
    rows = [(rng.choice("ab"), "s", f"t{i:04}", rng.randint(1, 30), rng.randint(1, 30)) for i in range(1500)]
    rng.shuffle(rows)
    table = pa.table([list(c) for c in zip(*rows)], names=["lang", "source", "term", "n", "lang_n"])
    got = {tuple(r.values()) for r in skyband(table, 4).to_pylist()}
    beats = lambda a, b: a[0] == b[0] and a[3] >= b[3] and a[4] <= b[4] and a[2] < b[2]
    assert got == {r for r in rows if sum(beats(o, r) for o in rows) < 4}
