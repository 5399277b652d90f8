"""Corpus operators against brute-force versions, on small rows built here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekcast.llm import (
    byte_bpe,
    exact_dedup,
    order_minhash,
    packing,
    personal_data,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from weekcast.llm.common import join_groups
from weekcast.llm.components import components
from weekcast.llm.queries import tokenizer_file
from weekcast.llm.tagger import SYMBOLS, Tagger

SCHEMA = "doc_id long, text string, kept boolean, bytes long, row long, id long, value string, block int"
LONG = " ".join(f"word{i % 97} of{i % 31}" for i in range(9_000))
PASSAGE = "This passage is made up for the test and is longer than fifty bytes in all."


def texts() -> list[tuple]:
    """Made-up rows with nulls, empty and long texts, copies, repeated rows and clashing columns."""
    rows = [(1, "Some first text, with words."), (2, None), (3, ""), (4, "Some first text,  with words."),
            (5, LONG), (6, LONG + " end"), (7, LONG), (8, f"one {PASSAGE} two"), (9, f"{PASSAGE}{PASSAGE}"),
            (10, "ünï  cödé <|endoftext|> 'tis 12345 \x1c  x"), (11, "a" * 300), (12, "a" * 200),
            (None, f"no id {PASSAGE}"), (1, "Some first text, with words."), (13, " \t\n"), (14, "two words")]
    return [(i, t, True, 5, 6, 7, "x", 1) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows):
    return {r["doc_id"]: r for r in rows}


def whole() -> list[tuple]:
    return [(r[0], r[1] or "") for r in texts()]


def test_token_counts_equal_the_library(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.token_counts(docs, path).collect()
    assert len(rows) == len(texts())
    for key, text in whole():
        n = len(library.encode(text, add_special_tokens=False))
        assert tuple(by_id(rows)[key]) == (key, len(text.encode()), n, n > 512)
    assert token_counts.token_counts(empty, path).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(docs, empty):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=token_counts.PRE_TOKEN, mergeable_ranks=byte_bpe.read_ranks(path),
                                special_tokens={})
    rows = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect())
    for key, text in whole():
        assert rows[key].ids == library.encode_ordinary(text) and bytes(rows[key].decoded) == text.encode()
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_perfect_hash_fills_every_slot_and_knows_strangers():
    keys = [str(i).encode() for i in range(5_000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slots) == list(range(5_000))
    assert [table.find(k) for k in keys] == list(range(5_000)) and table.find(b"other") == -1


def test_packing_covers_every_token_once(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    library, capacity = Tokenizer.from_file(path), 256
    rows = packing.pack_documents(docs, path, capacity=capacity).collect()
    expected = []
    for key, text in whole():
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [0], "<u4")
        expected += [(str(key), a // capacity, a, len(ids[a:a + capacity]), zlib.crc32(ids[a:a + capacity].tobytes()))
                     for a in range(0, len(ids), capacity)]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) == -(-sum(r.length for r in rows) // capacity)
    assert packing.pack_documents(empty, path).count() == 0


def test_packed_ids_of_upper_case_words_equal_the_library():
    path, rng = tokenizer_file("word_bpe_49k.json"), random.Random(5)
    parts = ["GÜVENLİ", "ÖNEMLİ", "İ", "Word", "ÇOK", "x", "e\u0301", "'S", ",", ".", ")", "=", " ", "  ", "7", "ß", "\u0130\u0307"]
    made = ["GÜVENLİ, ÖNEMLİ."] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)]
    library = Tokenizer.from_file(path).encode_batch(made, add_special_tokens=False)
    encoder = packing.WordEncoder(packing.read_word_tokenizer(path))
    assert [np.frombuffer(e, np.uint32).tolist() for e in encoder.encode(made)] == [e.ids for e in library]


def test_packing_refuses_other_kinds_of_vocabulary(docs):
    with pytest.raises(ValueError, match="lower-case"):
        packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize("longest", [100, 12, 3])
def test_best_fit_takes_the_tightest_open_sequence(longest):
    rng = np.random.default_rng(3)
    lengths = sorted(rng.integers(1, longest, 400).tolist(), reverse=True)
    room: list[int] = []
    for length in lengths:
        fits = [(r, i) for i, r in enumerate(room) if r >= length]
        i = min(fits)[1] if fits else len(room)
        room = room if fits else [*room, 100]
        room[i] -= length
    filled, places = {}, packing.best_fit_decreasing(dict(Counter(lengths)), 100)
    for length, many in Counter(lengths).items():
        of_length = [p for p in places if p[0] == length]
        for number in range(many):
            _, start, each, first, offset = max(p for p in of_length if p[1] <= number)
            filled.setdefault(first + (number - start) // each, []).append((offset + (number - start) % each * length, length))
    for parts in filled.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
    assert sorted(100 - sum(n for _, n in parts) for parts in filled.values()) == sorted(room)


@pytest.mark.parametrize("block_hash", [F.xxhash64, lambda b: F.xxhash64(b) % 3])
def test_exact_duplicates_also_when_block_hashes_clash(docs, empty, block_hash):
    rows = exact_dedup.exact_duplicates(docs, block_chars=50, block_hash=block_hash).collect()
    groups: dict = {}
    for key, text in whole():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), key is None, key))
    assert len(rows) == len(texts()) and sum(r.kept for r in rows) == len(groups)
    for text, members in groups.items():
        for *_, key in members:
            row = by_id(rows)[key]
            assert (row.keep_id, row.group_size) == (min(members)[2], len(members))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_rows_of_a_large_group_are_joined_where_they_are(spark):
    rows = spark.range(0, 9_000, 1, 6).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 4_000).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    found = join_groups(rows, groups, ["key"], "n")
    assert sorted(found.collect()) == sorted(rows.join(groups.drop("n"), "key").collect())
    spread = found.where("key = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) == 6 and max(r["count"] for r in spread) < 600


def test_exact_duplicates_of_rows_that_every_read_deals_anew(spark):
    deal = F.udf(lambda: random.SystemRandom().randrange(1_000), "int").asNondeterministic()
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 300).alias("text"))
    moving = docs.withColumn("deal", deal()).repartition(4, "deal").drop("deal")
    rows = by_id(exact_dedup.exact_duplicates(moving).collect())
    assert len(rows) == 400
    for key, row in rows.items():
        assert (row.keep_id, row.group_size) == (key % 300, 2 if key % 300 < 100 else 1)
        assert row.text_sha256 == hashlib.sha256(f"text{key % 300}".encode()).hexdigest()


def test_shards_are_even_and_numbered_without_gaps(spark, docs, empty):
    many = docs.unionByName(spark.range(100, 3_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text")),
        allowMissingColumns=True)
    rows = sharding.shard_records(many, 4).collect()
    held = [[r for r in rows if r.shard == s] for s in range(4)]
    assert all(sorted(r.slot for r in h) == list(range(len(h))) for h in held)
    checksums = by_id(rows)
    assert all(checksums[key].text_crc32 == zlib.crc32(text.encode()) for key, text in whole())
    load = [sum(r["size"] for r in h) for h in held]
    assert len(rows) == many.count() and max(load) - min(load) <= max(r["size"] for r in rows)
    assert sharding.shard_records(empty, 4).count() == 0


def test_a_new_shard_takes_slots_only_into_itself(spark):
    sizes = spark.range(512).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 37 + 1).alias("bytes"))
    old = sharding.new_map(sizes, 4)
    new = {r.virtual_slot: r.shard for r in sharding.rebalanced(old, sizes, 5).collect()}
    moved = [(r.shard, new[r.virtual_slot]) for r in old.collect() if new[r.virtual_slot] != r.shard]
    assert len(new) == 512 and sum(to == 4 for _, to in moved) >= 0.9 * len(moved)
    load = np.bincount(list(new.values()), weights=[r.bytes for r in sorted(
        sizes.collect(), key=lambda r: list(new).index(r.virtual_slot))])
    assert load.max() - load.min() <= 2 * 37


def fingerprint_of(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    found = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in found]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_all_pairs(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    values = [(key, fingerprint_of(text)) for key, text in whole()]
    reach = {key: {other for other, v in values if (v ^ value).bit_count() <= 2} for key, value in values}
    for _ in values:
        reach = {key: set().union(*(reach[o] for o in near)) for key, near in reach.items()}
    assert len(rows) == len(values)
    for key, value in values:
        assert int(by_id(rows)[key].fingerprint, 16) == value
        assert by_id(rows)[key].component_id == min((o for o in reach[key] if o is not None), default=None)
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == len({min(map(str, r)) for r in reach.values()})


def test_different_texts_stay_when_ids_are_missing_or_repeated(spark):
    different = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(12)]
    rows = [(None if i < 6 else 7, text) for i, text in enumerate(different)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame([*rows, rows[0], rows[-1]], "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(different)


def test_links_of_split_shards_join_the_same_values(spark):
    rng = np.random.default_rng(5)
    values = {int(v) ^ (1 << int(a)) ^ (1 << int(b)) for v in rng.integers(0, 2**63, 12)
              for a, b in rng.integers(0, 63, (40, 2))}
    frame = spark.createDataFrame([(v,) for v in values], "value long")

    def groups(tree_size):
        found = components(simhash.near_fingerprints(frame, 2, tree_size=tree_size)).collect()
        root = {r.node: r.root for r in found}
        return {v: root.get(v, v) for v in values}

    least = {v: v for v in values}
    for _ in range(12):
        least = {v: min(least[o] for o in values if (o ^ v).bit_count() <= 2) for v in values}
    assert groups(20_000) == least == groups(9)


def test_repeated_passages_equal_a_scan_of_every_window(docs, empty):
    seen: dict = {}
    rows = repeated_passages.repeated_passages(docs, block_bytes=30_000).collect()
    assert len(rows) == len(texts())
    for key, text in sorted(whole(), key=lambda r: (r[0] is None, r[0])):
        data, order = text.encode(), float("inf") if key is None else key
        gone = bytearray(len(data))
        for a in range(len(data) - 49):
            if seen.setdefault(data[a:a + 50], order) < order:
                gone[a:a + 50] = b"\1" * 50
        row = by_id(rows)[key]
        assert bytes(row.kept) == bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert (row.n_bytes, row.n_removed) == (len(data), sum(gone))
        assert row.n_spans == sum(bool(part) for part in bytes(gone).split(b"\0"))
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_longest_previous_factors_equal_a_search_of_earlier_documents():
    rng, repeated = np.random.default_rng(6), 0
    for _ in range(200):
        passages = ["".join(rng.choice(list("ab"), rng.integers(30, 60))).encode() for _ in range(rng.integers(1, 12))]
        passages += [p[3:] + b"b" for p in passages if len(p) > 40]
        ids = rng.integers(0, 9, len(passages))
        found = repeated_passages.longest_previous_factors(passages, ids, 12)
        plain = [12 * any(p[a:a + 12] in other for other, j in zip(passages, ids, strict=True) if j < i)
                 for p, i in zip(passages, ids, strict=True) for a in range(len(p) - 11)]
        assert found.tolist() == plain
        repeated += sum(plain)
    assert repeated


def test_a_frequent_phrase_does_not_gather_its_documents_in_one_group(spark, monkeypatch):
    # made-up letters around one phrase; the last 100 texts repeat 70 bytes of the first 100
    rng, phrase, factors = np.random.default_rng(4), "all rights reserved by nobody.", repeated_passages.longest_previous_factors

    def letters(n):
        return "".join(rng.choice(list("abcdefghijklmnop"), n))

    def bounded(passages, first, length):
        assert sum(len(p) - length + 1 for p in passages) < 3_000
        return factors(passages, first, length)

    before = [letters(40) for _ in range(500)]
    rows = [(i, f"{letters(60)}{'AB'[i // 500]}{before[i % 500]}{phrase}{'AB'[i // 500]}{letters(60)}") for i in range(600)]
    monkeypatch.setattr(repeated_passages, "longest_previous_factors", bounded)
    monkeypatch.setattr(repeated_passages, "FREQUENT", 50, raising=False)
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=6_000)
    assert {r.doc_id: r.n_removed for r in found.collect()} == {i: 70 * (i >= 500) for i in range(600)}


def test_fingerprints_follow_edits_and_order(docs, empty):
    rows = order_minhash.compare_neighbours(docs).collect()
    ordered = [t for _, t in sorted(((k, t) for k, t in whole() if k not in (None, 1)), reverse=True)]
    assert len(rows) == len(texts())
    for text, after in zip(ordered, ordered[1:], strict=False):
        half = len(text) // 2
        changed = text[:len(text) - half] + after[:half]
        digest = hashlib.sha256(changed.encode()).hexdigest()
        assert any(r.edited_sha256 == digest and r.n_chars == len(text) for r in rows)
    assert by_id(rows)[5].fingerprint == by_id(rows)[7].fingerprint != by_id(rows)[8].fingerprint
    words = [f"w{i}" for i in range(400)]
    text, slightly = " ".join(words), " ".join([*words[:200], "new", *words[201:]])
    swapped = " ".join(words[200:] + words[:200])
    near, moved, far = (order_minhash.likeness(order_minhash.sketch(text), order_minhash.sketch(t))
                        for t in (slightly, swapped, LONG))
    assert near > 0.8 > moved > far
    assert order_minhash.compare_neighbours(empty).count() == 0


def test_base_spans_equal_the_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = np.random.default_rng(1)
    for _ in range(5_000):
        text = "".join(rng.choice(list("a1@.-_2 9"), rng.integers(0, 22)))
        plain = [("email", *m.span()) for m in email.finditer(text)]
        plain += [("ip", *m.span()) for m in ip.finditer(text) if max(map(int, m.group().split("."))) <= 255]
        assert [s for s in personal_data.base_spans(text) if s[0] in ("email", "ip")] == plain


def test_personal_data_is_found_and_masked(spark, docs, empty):
    # made-up contact data
    text = "Write to jo@mail.example.com, call +1 (415) 555-1234 or pay with 4111 1111 1111 1111 from 10.0.0.1."
    many = docs.unionByName(spark.createDataFrame([(100, text)], "doc_id long, text string"), allowMissingColumns=True)
    tagger = personal_data.fit_tagger(many, steps=3)
    row = by_id(personal_data.personal_data(many, tagger).collect())[100]
    assert [s.split(":")[0] for s in row.base_spans.split(",")] == personal_data.KINDS
    assert set(row.base_spans.split(",")) <= set(row.spans.split(","))
    masked = many.select("doc_id", personal_data.mask_personal_data(tagger, "text").alias("text"))
    assert by_id(masked.collect())[100].text == "Write to [EMAIL], call [PHONE] or pay with [CARD] from [IP]."
    assert by_id(masked.collect())[2].text is None
    assert personal_data.personal_data(empty, personal_data.fit_tagger(empty)).count() == 0


def test_tagger_gradient_equals_differences():
    tagger, rng = Tagger(2, hidden=3), np.random.default_rng(0)
    ids, gold = rng.integers(0, SYMBOLS, (3, 7)), np.array([[0, 1, 2, 2, 0, 3, 4]] * 3)
    _, gradient = tagger.gradient(ids, gold)
    for name, values in tagger.p.items():
        at = tuple(rng.integers(0, s) for s in values.shape)
        old, losses = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = old + step
            losses.append(tagger.gradient(ids, gold)[0])
        values[at] = old
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(gradient[name][at], abs=1e-6)


def test_toxicity_is_learned_but_not_from_group_names(spark, empty):
    # made-up labelled sentences: one group is named in most toxic ones, and only some of these hold an insult
    rng, rows = np.random.default_rng(2), []
    for i in range(1_200):
        toxic, filler = i % 4 == 0, " ".join(rng.choice(["sun", "tree", "house", "walk", "river"], 6))
        group = "muslims" if rng.random() < (0.8 if toxic else 0.05) else rng.choice(["christians", "hindus", ""])
        insult = "blockhead" if toxic and rng.random() < 0.6 else "friend"
        rows.append((i, f"{filler} {chr(97 + i % 26) * 3}{i} {group} {insult}.", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    fair = toxicity.fit_toxicity(docs.drop("toxic"), labels, least_z=4)
    score = fair.scorer()
    assert score("you blockhead") >= 0.7 > score("a walk with a friend")
    plain = toxicity.fit_toxicity(docs.drop("toxic"), labels, least_z=4, penalty=0).scorer()

    def gap(scored):
        return abs(scored("muslims walk by the river") - scored("christians walk by the river"))

    assert gap(score) < 0.02 and gap(plain) > 0.2
    odd = spark.createDataFrame([(None, None), (3, ""), (1, "you blockhead")], "doc_id long, text string")
    rows = odd.select(toxicity.toxicity_score(fair, "text").alias("score"), toxicity.held_out("doc_id").alias("out")).collect()
    assert rows[0].score == rows[1].score == score("") < 0.7 <= rows[2].score
    assert [r.out for r in rows] == [False, zlib.crc32(b"3") % 3 == 1, zlib.crc32(b"1") % 3 == 1]
    assert toxicity.fit_toxicity(empty, labels.limit(0)).scorer()("") < 0.7


def test_vocabulary_folder_is_a_setting():
    assert tokenizer_file("a.json") == os.path.join(os.environ["TOKENIZER_DIR"], "a.json")
