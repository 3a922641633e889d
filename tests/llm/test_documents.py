"""Operators on whole documents, against plain versions.  All texts are made up for the tests;
the keys and passwords in them are random strings that open nothing."""

from __future__ import annotations

import base64
import math
import os
import random
import struct
import time
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from coursepulse.llm import (contamination, language, near_duplicates, phrases, secrets,
                             token_files)

SCHEMA = "doc_id long, text string, lang string, node int, row string, spans string, key string"


def documents(spark, texts, langs=None):
    rows = [(i, t, (langs or [None] * len(texts))[i], 1, "r", "s", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def invented(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_languages_are_learned_and_odd_texts_are_undetermined(spark):
    rng = random.Random(1)
    kinds = {"x": ["th", "ing", "er", "on"], "y": ["sch", "ung", "keit", "ö"]}
    langs = [rng.choice("xy") for _ in range(120)]
    df = documents(spark, [invented(rng, kinds[k], 30) for k in langs], langs)
    model = language.train(df.where("doc_id < 80"))
    found = language.language_of(model, F.col("text"))
    assert df.where("doc_id >= 80").where(found["lang_pred"] != F.col("lang")).count() == 0
    odd = documents(spark, [None, "", "12 !?", "thing", "thing", "thing" * 5000])
    got = [r.out for r in odd.orderBy("doc_id").select(found.alias("out")).collect()]
    assert [g.lang_pred for g in got] == ["und"] * 3 + ["x"] * 3 and got[3] == got[4]
    assert all(0 <= g.score <= 1 for g in got)
    nothing = language.language_of(language.train(df.limit(0)), F.col("text"))["lang_pred"]
    assert df.where(nothing != "und").count() == 0


def test_unlabelled_documents_are_not_dropped_silently(spark):
    with pytest.raises(ValueError, match="language label"):
        corpus_pipeline.keep_known_languages(spark, documents(spark, ["a text", "more text"]), "")


def test_forward_pass_sums_all_segmentations(monkeypatch):
    """Every piece has the same chance here, so a plain pass over the file's pieces is enough."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY)
    vocabulary, chance = language.load_vocabulary(path), 0.03
    monkeypatch.setattr(language, "LATTICE_BYTES", 40)
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file} | {bytes([b]) for b in range(256)}
    words = pa.array([b" thing", b" donaudampfschifffahrtsgesellschaft", b" internationalization" * 20, " überprüfungsverfahren".encode(), b" a"])
    for some in language.alike(words):
        units = words.take(pa.array(some))
        lengths, steps = language.lattice(units, vocabulary)
        kind = language.numbers(lengths)
        chances = kind.of(np.full((len(vocabulary), 1), chance))
        reached = language.forward(lengths, steps, chances, kind)
        for i, word in enumerate(units.to_pylist()):
            total = [Fraction(1)]
            for end in range(1, len(word) + 1):
                total.append(sum((total[start] for start in range(end) if word[start:end] in pieces),
                                 Fraction(0)) * Fraction(chance))
            exact = math.log(total[-1].numerator) - math.log(total[-1].denominator)
            assert kind.log(reached[len(word), i, 0]) == pytest.approx(exact)


def test_token_files_give_back_all_ids(spark, tmp_path):
    texts = ["The thing's here, isn't it?", None, "", "é É ½ 12ab <|endoftext|>", "x <|endoftext|> y<|endoftext|>, z",
             "x" * 3000,
             "a b\tc\r\n", "İstanbul ΟΔΟΣ é", "the the the", "the the the"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    token_files.write_token_files(documents(spark, texts), f"{tmp_path}/files", path)
    rows = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("key").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (
            start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    token_files.write_token_files(documents(spark, texts).limit(0), f"{tmp_path}/none", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_code_lengths_are_bounded_and_complete():
    counts = {i: 2 ** i for i in range(40)}
    lengths = token_files.code_lengths(counts, 12)
    assert max(lengths.values()) <= 12 and sum(2.0 ** -n for n in lengths.values()) == 1
    ids = np.array([39, 0, 5, 39] * 400, np.uint32)
    book = token_files.Codebook(lengths)
    assert (book.decode(*book.encode(ids), len(ids)) == ids).all()


def test_reordered_items_are_found(spark):
    item = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, item), (2, None), (3, "short item"), (4, "")],
                                  "item_id long, text string")
    df = documents(spark, [f"x {item.upper()} y", "six seven eight nine ten and one two three four five",
                           "one two three four x six seven eight nine ten", None, "", "a short item b"])
    found = {(r.doc_id, r.item_id): r.covered for r in contamination.find_leaks(df, items).collect()}
    assert found == {(0, 1): 10, (1, 1): 10, (5, 3): 2}
    assert {r.doc_id for r in contamination.without_leaks(df, items).collect()} == {2, 3, 4}
    assert contamination.find_leaks(df, items.limit(0)).count() == 0
    assert contamination.without_leaks(df.limit(0), items).count() == 0


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    items = [(1, "yes"), (2, "one two three four five six")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    df = documents(spark, ["yes it is", "so one two three four five six", "no"])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, df, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {0, 2}


def plain_tiles(text, item, width):
    """Greedy tiling by trying every pair of places for every length."""
    used, tiles = (set(), set()), []
    for n in range(min(len(text), len(item)), width - 1, -1):
        for i in range(len(text) - n + 1):
            for j in range(len(item) - n + 1):
                if (text[i:i + n] == item[j:j + n] and not used[0] & set(range(i, i + n))
                        and not used[1] & set(range(j, j + n))):
                    tiles.append((i, j, n))
                    used[0].update(range(i, i + n))
                    used[1].update(range(j, j + n))
    return tiles


def test_tiles_match_brute_force():
    assert contamination.greedy_tiles(*[np.arange(5, dtype=np.uint64)] * 2, 3) == [(0, 0, 5)]
    rng = random.Random(3)
    for _ in range(60):
        few = [f"w{i}" for i in range(rng.choice([1, 2, 4, 12]))]
        texts = [rng.choices(few, k=rng.randrange(40)) for _ in range(4)]
        items = [rng.choices(few, k=rng.randrange(25)) for _ in range(5)]
        texts.append(["x", *items[0][12:], "x", *items[0][:12]])
        index = contamination.index_items(list(range(5)), [" ".join(i) for i in items])
        found = contamination.find_items(pa.array([" ".join(t) for t in texts]), index, 0.8)
        expected = {}
        for t, text in enumerate(texts):
            for i, item in enumerate(items):
                tiles = plain_tiles(text, item, min(len(item), contamination.MIN_WORDS) or 1)
                if item and sum(n for *_, n in tiles) >= 0.8 * len(item):
                    expected[t, i] = tiles
        assert {(t, i): tiles for t, i, tiles in found} == expected


def test_long_texts_of_one_word_are_tiled_quickly():
    index = contamination.index_items([1], ["word " * 2000])
    began = time.process_time()
    found = contamination.find_items(pa.array(["word " * 20_000]), index, 0.8)
    assert found == [(0, 0, [(0, 0, 2000)])] and time.process_time() - began < 2


def test_phrase_fingerprints_see_the_neighbour(spark):
    rng = random.Random(4)
    texts = [invented(rng, ["ab", "cd", "ef", "é"], n) for n in (200, 200, 0, 1, 300)] + [None]
    got = phrases.compare_neighbours(documents(spark, texts).repartition(3)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for row, text, after in zip(got, plain, plain[1:] + plain[:1], strict=True):
        n = len(text)
        edited = text[:n - n // 2] + after[:n // 2]
        assert row.n_chars == n
        assert row.edited_fingerprint == phrases.encoded(phrases.signatures(pa.array([edited])))[0]
    assert got[0].near_edited > got[0].near_next and got[2].fingerprint == got[5].fingerprint
    assert phrases.compare_neighbours(documents(spark, texts).limit(0)).count() == 0


def test_texts_without_blanks_are_compared_by_their_characters():
    rng = random.Random(5)
    text = "".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(600))  # made up, says nothing
    other = "".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(600))
    own, edited, strange = phrases.signatures(pa.array([text, text[:590] + other[:10], other]))
    assert phrases.likeness(own[None], edited[None])[0] > 0.8
    assert phrases.likeness(own[None], strange[None])[0] < 0.5


def test_known_and_random_secrets(spark):
    key = "Qm9vR2x5c3RhbDk4N2hHc2RrZkpLSEZEczdmNnNkRmtqaA"
    texts = ["é API_key: 'abc123' secret=token:abcdefg", None, "", f"{key} HelloWorldHelloWorld2HelloWorld",
             "AKIA" + "Z9" * 8 + " " + "0a" * 12 + " token = abc", "same token=abcdef", "same token=abcdef"]
    rows = secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.start, s.kind, s.end) for s in r.spans] for r in rows] == [
        [(2, 0, 18)], [], [], [(0, 3, len(key))], [(0, 1, 20), (21, 2, 45)], [(5, 0, 17)], [(5, 0, 17)]]
    assert secrets.find_secrets(documents(spark, texts).limit(0)).count() == 0


def test_secret_scans_count_each_known_form(spark, tmp_path):
    # The credentials are made up for the test.
    assigned, access, digits = "token=zyxwvu", "AKIA" + "Z9" * 8, "0a" * 12
    texts = [f"{assigned} {assigned}", f"{access} {digits} {digits}", f"{digits} {assigned} {access}", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secrets.scan_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows] == [(2, 0, 0), (0, 1, 2), (1, 1, 1), (0, 0, 0)]


def test_secret_scans_keep_all_other_columns(spark):
    # The password is made up for the test.
    names = ["start", "kind", "end", "value", "row", "m", "input_0", "log_p", "a.b"]
    df = spark.createDataFrame([(*range(9), "password=abc123", "old")], [*names, "body", "spans"])
    row = secrets.find_secrets(df, "body").first()
    assert row.asDict(True) == {**dict(zip(names, range(9))),
                                "spans": [{"start": 0, "kind": 0, "end": 15}]}
    assert secrets.find_secrets(df.select("body"), "body").columns == ["spans"]


def whole_finds(spark, keys, other=()):
    """Whether each key is found as a whole, each in a text of its own beside other texts."""
    rows = secrets.find_secrets(documents(spark, [*keys, *other])).orderBy("doc_id").collect()
    return [any((s.start, s.end) == (0, len(key)) for s in row.spans)
            for key, row in zip(keys, rows)], sum(len(row.spans) for row in rows[len(keys):])


def ordinary_names(rng, n):
    """Made-up identifiers and paths that are long enough to be tested."""
    parts = ["Get", "User", "Name", "Order", "Total", "Index", "Value", "Page", "Item", "Count"]
    return ["".join(rng.choices(parts, k=6)) + str(rng.randrange(100)) for _ in range(n)]


def test_random_keys_are_found_at_the_shortest_length(spark):
    rng = random.Random(8)
    keys = ["".join(rng.choices(alphabet, k=20)) for *_, alphabet in secrets.ENCODINGS
            for _ in range(50)]
    found, other = whole_finds(spark, keys, ordinary_names(rng, 300))
    for i, (encoding, *_) in enumerate(secrets.ENCODINGS):
        assert sum(found[50 * i:50 * i + 50]) > 42, encoding
    assert other <= 15


def test_keys_of_all_usual_alphabets_are_found(spark):
    rng = random.Random(9)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in
            (lower + digits, upper + digits, lower + upper + digits + "-_") for _ in range(30)]
    found, _ = whole_finds(spark, keys)
    assert all(sum(found[i:i + 30]) > 26 for i in (0, 30, 60))


def test_copies_of_an_ordinary_string_hide_no_key(spark):
    tested = spark.createDataFrame(
        [(4, i, -12.0) for i in range(3)] + [(4, 9, -0.5)] * 50_000,
        "size_class int, value_hash long, log_p double")
    assert [r.limit for r in secrets.false_find_limits(tested).collect()] == [-12.0]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    base = [[f"w{rng.randrange(400)}" for _ in range(60)] for _ in range(6)]
    texts = [None, "", " ", "a b", "A B", "a b c"]
    for words in base:
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = f"n{rng.randrange(9)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    df = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_groups(df).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    df.write.parquet(path := near_duplicates_path(spark))
    kept = near_duplicates.without_near_duplicates(spark.read.parquet(path))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == df.columns
    assert near_duplicates.find_groups(df.limit(0)).count() == 0


def test_near_duplicates_do_not_depend_on_how_files_are_split(spark, monkeypatch):
    rng = random.Random(7)
    texts = [invented(rng, ["ab", "cd", "ef", "gh"], 20 + i) for i in range(40)]
    path = near_duplicates_path(spark)
    documents(spark, texts + texts[:10]).repartition(8, "doc_id").write.parquet(path)
    setting, link_nodes = "spark.sql.files.openCostInBytes", near_duplicates.link_nodes

    def split_anew(*args):
        spark.conf.set(setting, 1 << 27)  # from here on each file is a partition of its own
        return link_nodes(*args)

    monkeypatch.setattr(near_duplicates, "link_nodes", split_anew)
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, 1)
        found = near_duplicates.find_groups(spark.read.parquet(path)).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i % 40 for i in range(50)}
        spark.conf.set(setting, 1)
        kept = near_duplicates.without_near_duplicates(spark.read.parquet(path)).collect()
        assert sorted(r.doc_id for r in kept) == list(range(40))
    finally:
        spark.conf.set(setting, before)


def near_duplicates_path(spark):
    from coursepulse.session import scratch_path
    return scratch_path(spark, "test-documents")
