"""Fingerprints, tagging and patterns against plain versions, and the digests of the corpus jobs."""

import hashlib
import itertools
import re
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from weekcast.llm import order_minhash, personal_data, queries
from weekcast.llm.tagger import SYMBOLS, Tagger

ALL_BITS = 2**64 - 1


def mixed(x: int) -> int:
    x = (x ^ x >> 31) * 0x9E3779B97F4A7C15 & ALL_BITS
    x = (x ^ x >> 29) * 0xBF58476D1CE4E5B9 & ALL_BITS
    return x ^ x >> 32


def plain_sketch(text: str) -> list[int]:
    """One k-mer after another: number it, file it in a slot; then the two smallest of each slot in text order."""
    k, seen, slots = min(8, len(text)), defaultdict(int), defaultdict(list)
    for at in range(len(text) - k + 1 if text else 0):
        gram = 0
        for c in text[at:at + k]:
            gram = gram * 0x100000001B3 + ord(c) & ALL_BITS
        gram = mixed(gram) >> 24 << 24
        value = mixed(gram + seen[gram]) >> 24 << 24
        seen[gram] += 1
        slots[value >> 58].append((value, at))
    result = [0] * 64
    for slot, found in slots.items():
        in_order = [v for v, _ in sorted(sorted(found)[:2], key=lambda e: e[1])]
        together = 0
        for value in (in_order + [0])[:2]:
            together = mixed(together * 3 + value & ALL_BITS)
        result[slot] = 1 + together % 0xFFFF
    return result


def plain_likeness(a: list[int], b: list[int]) -> float:
    filled = [(x, y) for x, y in zip(a, b, strict=True) if x or y]
    return sum(x == y for x, y in filled) / len(filled) if filled else 1.0


def test_order_minhash_equals_a_plain_version(spark):
    rng = np.random.default_rng(8)
    texts = ["", "a", "short", "ababababababababab" * 9, "\U0001F600 ünï" * 30]
    texts += [" ".join(rng.choice(["red", "green", "blue", "x"], rng.integers(1, 90))) for _ in range(25)]
    rows = order_minhash.compare_neighbours(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r for r in rows.collect()}
    for i, text in enumerate(texts):
        after = texts[i - 1]  # ids descend, and the first follows the last
        half = len(text) // 2
        own, changed, following = map(plain_sketch, (text, text[:len(text) - half] + after[:half], after))
        assert found[i].fingerprint == "".join(f"{v:04x}" for v in own)
        assert found[i].edited_fingerprint == "".join(f"{v:04x}" for v in changed)
        assert (found[i].near_edited, found[i].near_next) == (plain_likeness(own, changed), plain_likeness(own, following))


def test_decoding_finds_the_best_of_all_tag_sequences():
    tagger, rng = Tagger(1, hidden=4), np.random.default_rng(3)
    tagger.p["next"] = rng.normal(0, 2, (3, 3))
    ids = rng.integers(0, SYMBOLS, (20, 6))
    scores, moves = tagger._scores(ids)[0], tagger.p["next"] + tagger.forbidden
    for window, decoded in enumerate(tagger.decode(ids).tolist()):
        assert tuple(decoded) == max(itertools.product(range(3), repeat=6), key=lambda tags: sum(
            scores[t, window, tag] for t, tag in enumerate(tags)) + sum(moves[a, b] for a, b in itertools.pairwise(tags)))


def test_card_and_phone_spans_equal_the_plain_patterns():
    def passes(number: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rng, seen = np.random.default_rng(4), set()
    for _ in range(6_000):
        text = "".join(rng.choice(list("0123456789 -+(x"), rng.integers(0, 40), p=[0.085] * 10 + [0.03] * 5))
        plain = []
        for kind, pattern in (("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
            for match in re.finditer(pattern, text):
                number = re.sub("[^0-9]", "", match.group())
                if (16 <= len(number) <= 19 and passes(number)) if kind == "card" else 8 <= len(number) <= 15:
                    plain.append((kind, *match.span()))
        assert [s for s in personal_data.base_spans(text) if s[0] in ("card", "phone")] == plain
        seen |= {kind for kind, *_ in plain}
    assert seen == {"card", "phone"}


def test_the_tagger_finds_numbers_that_the_patterns_miss():
    # made-up phone numbers; the patterns only know those with a plus sign
    rng = np.random.default_rng(5)

    def sentence(prefix: str) -> tuple[str, str]:
        number = f"({rng.integers(200, 999)}) {rng.integers(200, 999)}-{rng.integers(1000, 9999)}"
        return f"{rng.choice(['Please call', 'Our office has', 'Ring'])} {prefix}{number} for the order of {rng.integers(9)} chairs.", number

    shown = [(text, personal_data.base_spans(text)) for text, _ in (sentence("+1 ") for _ in range(150))]
    shown += [personal_data.rewritten(*s) for s in shown]
    tagger = Tagger(len(personal_data.KINDS))
    tagger.fit(*personal_data.training_windows(*map(list, zip(*shown, strict=True))), steps=120)
    unseen = [sentence("") for _ in range(40)]
    found = personal_data.PersonalData(tagger).find([text for text, _ in unseen])
    assert not any(base for base, _ in found)
    right = [("phone", text.index(number), text.index(number) + len(number)) in added
             for (text, number), (_, added) in zip(unseen, found, strict=True)]
    assert sum(right) >= 36


def test_jobs_return_digests_of_what_the_operators_give(spark, tmp_path):
    shared = "This sentence is made up for the test and has well over fifty bytes."
    texts = {1: f"one {shared}", 2: f"two {shared}", 3: None, 4: "jo@mail.example.com, made up"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def rows(job):
        return {r.doc_id: r for r in job(spark, str(tmp_path)).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    spaced, commas = rows(queries.bpe_round_trip), rows(queries.trie_round_trip)
    for key, text in texts.items():
        ids = [str(i) for i in library.encode(text or "", add_special_tokens=False).ids]
        assert tuple(spaced[key]) == (key, len(ids), digest(" ".join(ids)), digest(text or ""))
        assert tuple(commas[key]) == (key, len(ids), digest(",".join(ids)), digest(text or ""))
    kept = rows(queries.documents_without_repeats)
    assert [kept[i].kept_sha256 for i in (1, 2, 3)] == [digest(texts[1]), digest("two"), digest("")]
    personal = rows(queries.personal_data_spans)
    assert (personal[4].n_email, personal[4].base_sha256) == (1, digest("email:0:19"))
    assert (personal[3].n_email, personal[3].base_sha256, personal[3].spans) == (0, digest(""), "")
