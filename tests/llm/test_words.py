"""Trie encoding, ranked search and periodic runs against the library and brute-force versions."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.test_operators import SCHEMA, texts, whole
from weekcast.llm import periodic_runs, prefix_bpe, queries, ranked_search
from weekcast.llm.queries import tokenizer_file

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_trie_encoding_equals_the_library_and_decodes(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = prefix_bpe.decode_ids(prefix_bpe.encode_texts(docs, path), path).collect()
    want = [(key, library.encode(text, add_special_tokens=False).ids) for key, text in whole()]
    assert (sorted((str(r.doc_id), r.ids, r.decoded) for r in rows)
            == sorted((str(key), ids, library.decode(ids, skip_special_tokens=False)) for key, ids in want))
    assert prefix_bpe.encode_texts(empty, path).count() == 0


def test_trie_encoding_of_random_strings_equals_the_library():
    path, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(1)
    parts = [*"etaoinshrdlu-= \n", "aa", " the", "ing", "'s", "é", "İ", "日", "<|endoftext|>", "12", "🙂", "\x1c"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(5_000)] + ["a" * n for n in range(200)]
    with open(path, encoding="utf-8") as file:
        encoder = prefix_bpe.TrieEncoder(prefix_bpe.Vocabulary(file.read()))
    library = Tokenizer.from_file(path).encode_batch(made, add_special_tokens=False)
    assert [np.frombuffer(e, np.int32).tolist() for e in encoder.encode(made)] == [e.ids for e in library]


def test_trie_encoding_refuses_other_kinds_of_vocabulary(docs):
    with pytest.raises(ValueError, match="byte-level"):
        prefix_bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


def scored(rows, query, top):
    counted = [(key, Counter(t.translate(LOWER) for t in TERM.findall(text))) for key, text in rows]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding, found = Counter(t for _, c in counted for t in c), []
    for key, c in counted:
        m = 10 + 90 * c.total() * n_docs // n_terms
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                    for t in {t.translate(LOWER) for t in TERM.findall(query or "")} if t in c)
        if score > 0:
            found.append((-score, key is None, key or 0, key))
    return [(rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("segment", [40, 2_000_000])
def test_ranked_search_equals_scoring_every_document(spark, docs, empty, monkeypatch, segment):
    monkeypatch.setattr(ranked_search, "SEGMENT", segment)
    monkeypatch.setattr(ranked_search, "STRIDE", 16)
    monkeypatch.setattr(ranked_search, "QUERIES", 4)
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)] + ["Größe", "日本"]
    share = 1 / np.arange(1, len(words) + 1)
    made = [(i, " ".join(rng.choice(words, rng.integers(0, 40), p=share / share.sum()))) for i in range(100, 500)]
    items = [(1, "W0 w1 w40 w59"), (2, "w0 w1, w2!"), (3, None), (4, ""), (5, "unknown"), (6, "größe GRÖSSE Größe 日本"),
             (7, "some text with words of passage"), (8, "w3 w3 w50"), (None, "w9")]
    many = docs.unionByName(spark.createDataFrame(made, "doc_id long, text string"), allowMissingColumns=True)
    table = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, score int")
    rows = ranked_search.ranked_search(many.repartition(3), table, top=7).collect()
    want = [(item, *row) for item, text in items for row in scored(whole() + made, text, 7)]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))
    assert ranked_search.ranked_search(empty, table).count() == 0
    assert ranked_search.ranked_search(docs, table.limit(0)).count() == 0


def runs_of(words):
    """Every run as (start, period, length), by comparing each word with that a period later."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(period % d == 0 and words[start:start + length - d] == words[start + d:start + length]
                          for d in range(1, period))
            if end > start and length >= max(24, 3 * period) and not shorter:
                found.append((start, period, length))
            start = end + 1
    return sorted(found)


def repetitive_texts():
    """Made-up texts of few different words, most of them with runs."""
    rng, made = random.Random(3), []
    for key in range(300):
        words = []
        while len(words) < rng.choice([5, 60, 300]):
            unit = [str(rng.randint(0, rng.choice([1, 30]))) for _ in range(rng.randint(1, rng.choice([2, 12, 40])))]
            words += (unit * rng.choice([1, 3, 9]))[:rng.randint(1, 9 * len(unit))]
        made.append((1_000 + key, " \n".join(words)))
    return made


def test_periodic_runs_equal_comparing_all_words(spark, docs, empty):
    made = repetitive_texts()
    many = docs.unionByName(spark.createDataFrame([*made, made[0]], "doc_id long, text string"), allowMissingColumns=True)
    rows, want = periodic_runs.periodic_runs(many).collect(), []
    for key, text in [*whole(), *made, made[0]]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = runs_of(words) if len(words) < 1_000 else []
        gone = {i for start, period, length in found for i in range(start + period, start + length)}
        want.append((str(key), found, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sum(len(found) for _, found, _ in want) > 100
    assert sorted((str(r.doc_id), [tuple(run) for run in r.runs], r.collapsed) for r in rows) == sorted(want)
    assert periodic_runs.periodic_runs(empty).count() == 0


def test_run_digests_name_the_run_of_most_periods(spark):
    made = repetitive_texts()
    rows = {r.doc_id: r for r in queries.periodic_run_digests(spark.createDataFrame(made, "doc_id long, text string"))
            .withColumn("milli", F.expr("1000 * length div period")).collect()}
    for key, text in made:
        found, row = runs_of(text.split()), rows[key]
        best = min(found, key=lambda r: (-Fraction(r[2], r[1]), r[0], r[1]), default=(None, None, None))
        assert (row.n_runs, row.start, row.period, row.length) == (len(found), *best)
        assert row.exponent_milli == row.milli
