"""Finding secrets in texts: known forms, and strings that pass tests for randomness.

Known forms are assignments to names like ``password``, access key ids and long hex
strings.  Keys of other forms give themselves away by being random.  For each long run
of key characters the encoding is inferred from the characters it uses, and a battery
of tests compares it with uniform draws from that encoding's alphabet:

* chi-squared: are all symbols about equally frequent?
* runs: do symbols of the lower and upper half of the alphabet alternate as by chance?
* serial correlation: does a symbol tell anything about the next one?

A string that fails any of them is not random.  Of the others, short ones may be names
or numbers that pass by luck.  So each string is also weighed by how likely its symbols
follow each other in ordinary names, paths and numbers, against uniform draws.  Ordinary
strings reach a ratio of r with a probability of at most 1 / r, and within each class of
lengths the Benjamini-Hochberg rule sets the limit that keeps the expected share of
false finds below ``FALSE_SHARE``.

All steps are column expressions.  Texts are read once; only spans are shuffled.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.session import cut_lineage

#: Kind, pattern, the group whose length counts, and the least length of it.
ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
FORMS = (("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
         ("hex", r"[0-9a-f]{24,}", 0, 24))
#: Runs of characters that are tested for randomness, of plain and of URL-safe keys.
RUNS = (r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}")
#: Encoding, the characters it may and must use, and its alphabet.
ENCODINGS = (
    ("hex", "^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    ("HEX", "^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", ascii_uppercase + "234567"),
    ("lower", "^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", ascii_lowercase + digits),
    ("upper", "^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", ascii_uppercase + digits),
    ("base64", "^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+$",
     ascii_uppercase + ascii_lowercase + digits + "+/"),
    ("base64url", "^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]+$",
     ascii_uppercase + ascii_lowercase + digits + "-_"))
#: Standard deviations from the expected value at which a test rejects randomness (one string in a thousand).
REJECT_AT = 3.3
#: Expected share of false finds among the strings found by their randomness.
FALSE_SHARE = 0.05

#: All symbols of keys: lower case, upper case, digits and signs.
SYMBOLS = ascii_lowercase + ascii_uppercase + digits + "+/-_"
#: How often a symbol of each of these classes is followed by one of each class in ordinary strings.
CLASS_CHANGES = ((0.88, 0.04, 0.03, 0.05), (0.22, 0.68, 0.04, 0.06),
                 (0.06, 0.06, 0.78, 0.10), (0.50, 0.25, 0.20, 0.05))
#: File of word pieces of many languages, whose letter pairs stand for ordinary strings.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Share of the probability that all letters have alike, so that no pair is impossible.
FLOOR = 0.05

_ORDER = {kind: i for i, kind in enumerate([f[0] for f in FORMS] + ["random"])}


def matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern as an array of gap before, size, value and whether it counts.

    The text around the matches gives their places, so positions need no second search.
    """
    gaps = F.split(text, pattern, -1)
    sizes = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.transform(F.arrays_zip(gaps.alias("gap"), sizes.alias("all"), values.alias("value")),
                        lambda m, i: F.struct(
                            F.lit(kind).alias("kind"), i.alias("n"),
                            F.length(m["gap"]).alias("gap"), F.length(m["all"]).alias("size"),
                            m["value"].alias("value"),
                            (F.length(m["value"]) >= least).alias("counts")))
    return F.when(text.rlike(pattern), found)


def find_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Known forms and runs to be tested, one row per match: ``row`` (a number for each
    input row), all other input columns, ``kind``, ``start`` and ``end`` in code points
    (end exclusive) and ``value``.  An input row without any has one row of nulls."""
    kept = [c for c in documents.columns if c != text]
    content = F.coalesce(F.col(text), F.lit(""))
    random = _ORDER["random"]
    every = [matches(content, _ORDER[kind], *form) for kind, *form in FORMS]
    every += [matches(content, random + i, run, 0, 20) for i, run in enumerate(RUNS)]
    empty = F.array().cast("array<struct<kind:int,n:int,gap:int,size:int,value:string,counts:boolean>>")
    found = documents.withColumn("row", F.monotonically_increasing_id()).select(
        "row", *kept, F.explode_outer(F.concat(*[F.coalesce(m, empty) for m in every])).alias("m"))
    before = Window.partitionBy("row", "m.kind").orderBy("m.n")
    placed = found.withColumn("end", F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(before))
    # The text after a last match has a gap only; like a match that is too short it counts for nothing.
    return placed.select("row", *kept, F.when(
        F.col("m.counts"), F.least("m.kind", F.lit(random))).alias("kind"),
                         (F.col("end") - F.col("m.size")).alias("start"), "end",
                         F.col("m.value").alias("value"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out one time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def randomness(value: Column, logs: Column) -> Column:
    """Test a string of key characters: the natural logarithm of the greatest probability
    that an ordinary string looks as random, by the ``logs`` of :func:`pair_logs`.

    It is 0 where a test rejects randomness, and null where the characters fit no encoding.
    """
    encoding = F.coalesce(*[F.when(value.rlike(form), F.lit(symbols))
                            for _, form, symbols in ENCODINGS])
    characters = F.regexp_extract_all(value, F.lit("."), F.lit(0))
    coded = once(encoding, lambda alphabet: F.struct(
        F.transform(characters, lambda c: F.instr(alphabet, c).cast("double")).alias("codes"),
        F.length(alphabet).alias("k")))
    return F.when(encoding.isNotNull(), once(coded, lambda c: once(
        _sums(c["codes"], c["k"]), lambda s: F.when(
            _looks_uniform(s, c["k"].cast("double")),
            F.least(F.lit(0.0), ordinary_log(characters, logs) + (s["n"] - 1) * F.log(c["k"])
                    + math.log(len(ENCODINGS)))).otherwise(0.0))))


def letter_chances(vocabulary: str) -> list[list[float]]:
    """Probability of each letter after a, b, ... z and at a word's start, in a file of word pieces."""
    with open(vocabulary, "rb") as file:
        pieces = [base64.b64decode(line.split()[0]).decode("utf-8", "ignore").lower()
                  for line in file if line.strip()]
    pairs = Counter(pair for piece in pieces for pair in zip(piece, piece[1:]))
    rows = [[pairs[before, letter] for letter in ascii_lowercase] for before in ascii_lowercase + " "]
    return [[FLOOR / 26 + (1 - FLOOR) * n / max(1, sum(row)) for n in row] for row in rows]


def pair_logs(vocabulary: str) -> Column:
    """Logarithms of the probability of each of ``SYMBOLS`` after each, in ordinary strings."""
    letters = letter_chances(vocabulary)
    kinds = [0] * 26 + [1] * 26 + [2] * 10 + [3] * 4
    out = []
    for a, before in enumerate(kinds):
        for b, kind in enumerate(kinds):
            goes_on = before < 2 and (before, kind) != (0, 1)  # an upper-case letter starts a word
            chance = (letters[a % 26 if goes_on else 26][b % 26] if kind < 2
                      else 1 / kinds.count(kind))
            out.append(math.log(CLASS_CHANGES[before][kind] * chance))
    return F.split(F.lit(" ".join(f"{x:.3f}" for x in out)), " ").cast("array<double>")


def ordinary_log(characters: Column, logs: Column) -> Column:
    """Logarithm of the probability that an ordinary string goes on like this after its first
    character."""
    places = F.transform(characters, lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
    return once(places, lambda at: F.aggregate(
        F.sequence(F.lit(1), F.size(at) - 1), F.lit(0.0),
        lambda total, i: total + F.get(logs, F.get(at, i - 1) * len(SYMBOLS) + F.get(at, i))))


def _sums(codes: Column, symbols: Column) -> Column:
    """What the tests need to know of a string's symbol numbers (from 1)."""
    def total(of: Column) -> Column:
        return F.aggregate(of, F.lit(0.0), lambda a, x: a + x)

    middle = (symbols + 1) / 2
    pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"),
                         F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
    return F.struct(
        F.size(codes).cast("double").alias("n"),
        total(F.transform(F.sequence(F.lit(1), symbols), lambda s: F.pow(
            F.size(F.filter(codes, lambda c: c == s)).cast("double"), F.lit(2.0)))).alias("squares"),
        F.size(F.filter(codes, lambda c: c > middle)).cast("double").alias("upper"),
        F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).alias("changes"),
        total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))).alias("products"),
        total(F.transform(codes, lambda c: (c - middle) * (c - middle))).alias("variation"))


def _looks_uniform(sums: Column, k: Column) -> Column:
    """Whether none of the tests rejects uniform draws from ``k`` symbols."""
    n, squares = sums["n"], sums["squares"]
    uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1))
    mixed = 2 * sums["upper"] * (n - sums["upper"])
    runs = F.try_divide(sums["changes"] - mixed / n,
                        F.sqrt(mixed * (mixed - n) / (n * n * (n - 1))))
    serial = F.sqrt(n) * F.try_divide(sums["products"], sums["variation"])
    return ((uniform < REJECT_AT) & F.coalesce(F.abs(runs) < REJECT_AT, F.lit(False))
            & (F.abs(serial) < REJECT_AT))


def false_find_limits(tested: DataFrame, share: float = FALSE_SHARE) -> DataFrame:
    """The largest ``log_p`` of a find per class of lengths (``size_class``).

    Each different string (``value_hash``) is one test, however often it occurs: copies of an
    ordinary text say nothing about other strings.  Probabilities are rounded up to steps of a tenth of their logarithm, so that the
    Benjamini-Hochberg rule needs counts only.
    """
    strings = tested.select("size_class", "value_hash", "log_p").distinct()
    steps = strings.groupBy("size_class", F.ceil(F.col("log_p") * 10).alias("step")).count()
    of_class = Window.partitionBy("size_class")
    return (steps.withColumn("below", F.sum("count").over(of_class.orderBy("step")))
            .withColumn("all", F.sum("count").over(of_class))
            .where(F.exp(F.col("step") / 10) * F.col("all") / F.col("below") <= share)
            .groupBy("size_class").agg((F.max("step") / 10).alias("limit")))


def find_secrets(documents: DataFrame, text: str = "text",
                 vocabulary_folder: str | None = None) -> DataFrame:
    """Add ``spans`` to every row: an array of ``start``, ``kind`` (0 assign, 1 access,
    2 hex, 3 random) and ``end``, in code points, end exclusive, in that order.

    Random strings that touch a known form are not listed again, and where two of them overlap,
    the later one is listed from the end of the earlier one.  A null or empty text has
    no spans; repeated rows keep their own; the text column is dropped and one named
    ``spans`` replaced; all others stay.  An empty table gives an empty result.

    The driver counts the letter pairs of ordinary strings in the file ``VOCABULARY`` of
    ``vocabulary_folder`` (if not given: of ``TOKENIZER_DIR``).
    """
    logs = pair_logs(os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    names = {f"input_{i}": c for i, c in enumerate(documents.columns) if c not in (text, "spans")}
    kept = list(names)  # names of their own, so that none meets a working column
    random = _ORDER["random"]
    found = find_spans(documents.select(
        *[F.col(f"`{c}`").alias(name) for name, c in names.items()], F.col(text).alias("text")))
    tested = cut_lineage(found.select(
        "row", *kept, "kind", "start", "end", F.floor(F.log2(F.length("value"))).alias("size_class"),
        F.xxhash64("value").alias("value_hash"),
        F.when(F.col("kind") == random, randomness(F.col("value"), logs)).alias("log_p")), "secret-spans")
    limits = false_find_limits(tested.where("log_p is not null"))

    by_start = Window.partitionBy("row").orderBy("start")
    known_end = F.max(F.when(F.col("kind") != random, F.col("end"))).over(
        by_start.rangeBetween(Window.unboundedPreceding, 0))
    next_known = F.min(F.when(F.col("kind") != random, F.col("start"))).over(
        by_start.rangeBetween(0, Window.unboundedFollowing))
    new = (F.coalesce(F.col("log_p") <= F.col("limit"), F.lit(False))
           & F.coalesce(F.col("known_end") <= F.col("start"), F.lit(True))
           & F.coalesce(F.col("next_known") >= F.col("end"), F.lit(True)))
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(
        Window.unboundedPreceding, -1)
    listed = (tested.join(F.broadcast(limits), "size_class", "left")
              .withColumns({"known_end": known_end, "next_known": next_known})
              .withColumn("new_find", new)
              .withColumn("covered_until", F.max(F.when(F.col("new_find"), F.col("end"))).over(earlier)))
    span = F.when(F.col("kind") != random, F.struct("start", "kind", "end")).when(
        F.col("new_find") & F.coalesce(F.col("covered_until") < F.col("end"), F.lit(True)),
        F.struct(F.greatest("start", "covered_until").alias("start"), "kind", "end"))
    return (listed.groupBy("row")
            .agg(*[F.first(c).alias(c) for c in kept],
                 F.array_sort(F.collect_list(span)).alias("spans"))
            .select(*[F.col(name).alias(c) for name, c in names.items()], "spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in _ORDER])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def number_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == _ORDER[kind])).cast("long")


def scan_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and all spans."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"] < _ORDER["random"])
    counts = [number_of(spans, kind).alias(f"n_{kind}") for kind, *_ in FORMS]
    return find_secrets(documents).select(
        "doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"),
        written(spans).alias("spans"))
