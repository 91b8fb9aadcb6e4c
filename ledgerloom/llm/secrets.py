"""Find secrets in text: known forms by pattern, unknown ones by their randomness.

Pattern spans are assignments to secret-like names, cloud access keys and long
hexadecimal runs.  The other candidates are unbroken runs of letters, digits
and base64 marks.  Each gets an inferred encoding (hexadecimal, base32, base64)
and three tests: a chi-squared test of uniform use of the alphabet, a runs test
of changes between character classes, and the serial correlation of neighbouring
characters.  Each test asks how likely prose, identifiers or numbers of the same
length would look this random, so long strings need less striking figures.  The
three are combined, and a Benjamini-Hochberg threshold per length class keeps
the expected share of false finds below a rate over the whole corpus.

Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LONG = ASSIGN.replace("-]+)", "-]{8,})$")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Characters of random strings, and two neighbours of which one is a digit, capital or small letter and the other isn't.
MARKED = "[A-Za-z0-9+/_=-]"
CHANGE = "(?:[0-9](?=[A-Za-z])|[A-Z](?=[a-z0-9])|[a-z](?=[A-Z0-9]))"
#: Strings of under 23 characters with fewer than two such changes can't reach a
#: score of 3, and no threshold is lower at the rate below; all others are tested.
#: Plain words have one at most, and are passed over first as that is quicker.
PLAIN = f"[A-Z]?[a-z]{{0,21}}+(?!{MARKED})"
RUN = f"(?<!{MARKED})(?!{PLAIN})(?:(?={MARKED}{{23}})|(?={MARKED}*?{CHANGE}{MARKED}*?{CHANGE})){MARKED}+"
#: Long texts are searched piece by piece.  A piece ends where no span can go on:
#: after a character that no span holds, or after a blank between two words.
PIECE = r"""(?s).{2000}.*?(?:(?<=[^A-Za-z0-9+/_.=:"'\x20-])|(?<=[^\x20:="']\x20)(?=[^\x20:=]))|.+"""
FALSE_DISCOVERY_RATE = 0.001
#: Of each encoding: the size of its alphabet, the squared distance of readable
#: strings from uniform use of it times that size, and their share of neighbours
#: in different character classes.
ENCODINGS = {"hex": (16.0, 1.5, 0.12), "base32": (32.0, 1.0, 0.08), "base64": (64.0, 2.5, 0.15)}
SCORE_STEP = 0.25


def matches(text: Column, at: Column, pattern: str, kind: str, keep: str | None = None) -> Column:
    """Array of (start, kind_order, end, kind, found) of all leftmost matches, in code points.

    The text between matches and the matches alternate, so running lengths give
    the positions.  ``at`` is where the text starts.  ``keep`` is a pattern that
    a match must contain to be listed.
    """
    item = "struct<start:int,kind_order:int,end:int,kind:string,found:string>"
    begin = F.struct(at.cast("int").alias("at"), F.array().cast(f"array<{item}>").alias("out"))
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        one = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), end.alias("end"),
            F.lit(kind).alias("kind"), x["found"].alias("found"),
        ).cast(item)
        listed = x["found"].isNotNull() if keep is None else x["found"].rlike(keep)
        return F.struct(end.alias("at"), F.when(listed, F.concat(state["out"], F.array(one))).otherwise(state["out"]).alias("out"))

    return F.when(text.rlike(pattern), F.aggregate(steps, begin, step, lambda s: s["out"])).otherwise(begin["out"])


def tail_digits(z: Column) -> Column:
    """-log10 of the chance that a standard normal value exceeds z, for z from 0 on."""
    z = F.greatest(z, F.lit(0.0))
    return (z * z / 2 + F.log(z + F.sqrt(z * z + 8 / math.pi)) - 0.5 * math.log(2 / math.pi)) / math.log(10)


def tested(strings: Column) -> Column:
    """Add to each match its encoding, length class and score.

    The score is -log10 of the combined chance that a readable string of the
    same length would look this random in all three tests.
    """
    def measured(x: Column) -> Column:
        encoding = (
            F.when(x["found"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
            .when(x["found"].rlike("^[A-Z2-7]+=*$"), "base32").otherwise("base64")
        )
        codes = F.transform(F.regexp_extract_all(x["found"], F.lit("."), F.lit(0)), F.ascii)
        return F.struct(x.alias("match"), encoding.alias("encoding"), codes.alias("codes"), F.length(x["found"]).cast("double").alias("n"))

    def counted(x: Column) -> Column:
        codes, n = x["codes"], x["n"]
        mean = F.aggregate(codes, F.lit(0.0), lambda s, c: s + c) / n
        squares = F.aggregate(
            F.array_distinct(codes), F.lit(0.0),
            lambda s, c: s + F.pow(F.size(F.filter(codes, lambda other: other == c)).cast("double"), F.lit(2.0)),
        )
        return F.struct(*[x[f].alias(f) for f in ("match", "encoding", "codes", "n")], mean.alias("mean"), squares.alias("squares"))

    def scored(x: Column) -> Column:
        n, codes = x["n"], x["codes"]
        size, skew, changing = (
            F.when(x["encoding"] == "hex", ENCODINGS["hex"][i]).when(x["encoding"] == "base32", ENCODINGS["base32"][i])
            .otherwise(ENCODINGS["base64"][i]) for i in range(3)
        )
        # Marks such as - and _ have no class: words joined by them change none.
        kind = lambda c: F.when(c.between(48, 57), 0).when(c.between(65, 90), 1).when(c.between(97, 122), 2)
        length = F.size(codes) - 1
        pairs = lambda f: F.aggregate(
            F.zip_with(F.slice(codes, 1, length), F.slice(codes, 2, length), f), F.lit(0.0), lambda s, v: s + v
        )
        changes = pairs(lambda a, b: F.when(kind(a) != kind(b), 1.0).otherwise(0.0))
        products = pairs(lambda a, b: (a - x["mean"]) * (b - x["mean"]))
        spread = F.aggregate(codes, F.lit(1e-9), lambda s, c: s + (c - x["mean"]) * (c - x["mean"]))
        uniform = (size - 1 + n * skew - (x["squares"] * size / n - n)) / F.sqrt(2 * (size - 1) + 4 * n * skew)
        runs = (changes - (n - 1) * changing) / F.sqrt((n - 1) * changing * (1 - changing))
        serial = (0.5 - F.abs(products / spread)) * F.sqrt(n)
        return F.struct(
            x["match"].alias("match"), F.floor(F.log2(n)).cast("int").alias("length_class"),
            tail_digits((uniform + runs + serial) / math.sqrt(3)).alias("score"),
        )

    return F.transform(F.transform(F.transform(strings, measured), counted), scored)


def score_thresholds(scores: DataFrame, rate: float) -> dict[int, float]:
    """Per length class, the lowest score at which the expected share of false finds is within the rate.

    Scores are counted in steps up to a fixed top, and length classes double,
    so what is ranked and returned has a bounded number of rows.
    """
    step = F.least(F.floor(F.col("score") / SCORE_STEP), F.lit(400)).cast("int").alias("step")
    counts = scores.groupBy("length_class", step).count()
    whole = Window.partitionBy("length_class")
    ranked = counts.select(
        "length_class", "step",
        F.sum("count").over(whole.orderBy(F.desc("step"))).alias("found"), F.sum("count").over(whole).alias("all"),
    )
    false = F.col("all") * F.pow(F.lit(10.0), -F.col("step") * SCORE_STEP)
    least = ranked.filter(false <= rate * F.col("found")).groupBy("length_class").agg(F.min("step").alias("step"))
    return {row.length_class: row.step * SCORE_STEP for row in least.collect()}


def searched(text: Column) -> Column:
    """Per piece of a text, its pattern spans and its tested strings.

    Strings and spans are compared within a piece only, so that the work grows
    with the length of the text.
    """
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    starts = F.aggregate(pieces, F.array(F.lit(0)), lambda s, p: F.concat(s, F.array(F.element_at(s, -1) + F.length(p))))
    placed = F.filter(F.arrays_zip(pieces.alias("text"), starts.alias("at")), lambda p: p["text"].isNotNull())

    def spans(p: Column) -> Column:
        find = lambda *pattern: matches(p["text"], p["at"], *pattern)
        base = F.concat(find(ASSIGN, "assign", ASSIGN_LONG), find(ACCESS, "access"), find(HEX, "hex"))
        return F.struct(base.alias("base"), tested(find(RUN, "random")).alias("strings"))

    def compared(p: Column) -> Column:
        covered = lambda s: F.exists(p["base"], lambda b: (b["start"] < s["match"]["end"]) & (s["match"]["start"] < b["end"]))
        return F.struct(p["base"].alias("base"), F.transform(p["strings"], lambda s: s.withField("covered", covered(s))).alias("strings"))

    return F.transform(F.transform(placed, spans), compared)


def with_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add ``base`` and ``spans``, arrays of (start, kind_order, end, kind), to documents.

    ``base`` holds the pattern spans; ``spans`` also has the random strings that
    overlap none of them.  Both are ordered by start, then kind.  Positions are
    code points with exclusive ends.  A null or empty text has no spans.  All
    rows stay, repeated ones too, and columns with those two names are replaced.
    ``rate`` is at most 0.001, the rate for which strings are chosen.
    """
    if not 0 < rate <= FALSE_DISCOVERY_RATE:
        raise ValueError(f"rate must be above 0 and at most {FALSE_DISCOVERY_RATE}")
    found = docs.withColumn("__pieces", searched(F.coalesce(F.col("text"), F.lit(""))))
    strings = F.flatten(F.transform("__pieces", lambda p: p["strings"]))
    least = score_thresholds(found.select(F.explode(strings).alias("s")).select("s.length_class", "s.score"), rate)

    def random(s: Column) -> Column:
        enough = F.lit(False)
        for length_class, score in least.items():
            enough = enough | ((s["length_class"] == length_class) & (s["score"] >= score))
        return enough & ~s["covered"]

    base = F.flatten(F.transform("__pieces", lambda p: p["base"]))
    random_spans = F.transform(F.filter(strings, random), lambda s: s["match"])
    found = found.withColumns({"base": F.array_sort(base), "spans": F.array_sort(F.concat(base, random_spans))}).drop("__pieces")
    plain = lambda name: F.transform(name, lambda x: x.dropFields("found"))
    return found.withColumns({"base": plain("base"), "spans": plain("spans")})


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern spans, and all spans."""
    found = with_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
