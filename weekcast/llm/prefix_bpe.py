"""Byte-level BPE over a trie of words.

A prefix's encoding ends in one certain token, and what stands before that
token is the encoding of a shorter prefix.  So every node of a trie needs no
more than its last token: distinct words are put into the trie depth first, a
prefix that words share is worked out once, and a word's ids are read off
backwards along its path.
"""

from __future__ import annotations

import json
import math
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import map_slices, record_batch, whole_text
from weekcast.llm.token_counts import PRE_TOKEN, read_tokenizer

#: Words, and pairs of tokens, that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, and how each was merged from two others.

    ``whole`` holds the tokens that their own bytes are encoded to.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        names, to_byte = spec["model"]["vocab"], byte_characters()
        as_bytes = {name: bytes(map(to_byte.__getitem__, name)) for name in names}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes = {i: as_bytes[name] for name, i in names.items()}
        self.bytes |= {i: content.encode() for content, i in self.special.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = {(names[a], names[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {names[a + b]: (names[a], names[b]) for a, b in merges}
        self.rank = {i: self.merged[pair] for i, pair in self.parts.items()}
        for (a, b), rank in self.merged.items():
            if max(self.rank.get(a, -1), self.rank.get(b, -1)) >= rank:
                raise ValueError("a merge comes before those that make its parts")
        if len(self.parts) < len(merges):
            raise ValueError("a token is made by more than one merge")
        self.whole = {names[name]: token for name, token in as_bytes.items() if len(token) == 1}
        for i, (a, b) in self.parts.items():
            if a in self.whole and b in self.whole and self.stay_apart(a, b, self.rank[i]):
                self.whole[i] = self.bytes[i]
        self.ids = {token: i for i, token in self.whole.items()}
        self.longest = max(map(len, self.ids), default=0)

    def stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge of rank below ``before`` joins two neighbours' bytes.

        Follows the parts at their border back in time: a pair of parts merges if
        its rank comes before those at which its two sides grew.
        """
        left_grew = right_grew = before
        while True:
            rank = self.merged.get((left, right), math.inf)
            if rank < left_grew and (rank < right_grew or rank == right_grew < before):
                return False
            made_left, made_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_grew, left = made_left, self.parts[left][1]
            else:
                right_grew, right = made_right, self.parts[right][0]


class WordTrie:
    """Encodes distinct words along the trie of their prefixes.

    Sorted words are that trie's depth-first order, so it is never stored: the
    last tokens on the path to the current word are all that is kept, and each
    word goes on from the prefix that it shares with the one before.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.sizes = {i: len(token) for i, token in vocabulary.bytes.items()}
        self.neighbours: dict[tuple[int, int], bool] = {}

    def _last_token(self, word: bytes, end: int, path: list[int]) -> int:
        """The token that ends the encoding of ``word[:end]``; ``path`` has those of all shorter prefixes.

        Just one token can: it does not merge with the token before it.  Often
        it is the last prefix's token with one byte more, so that is tried first.
        """
        ids, known = self.vocabulary.ids, self.neighbours
        grown = end - 1 - self.sizes.get(path[-1], 0)
        for start in chain((grown,), range(end - 1, max(0, end - self.vocabulary.longest) - 1, -1)):
            token = ids.get(word[start:end])
            if token is None:
                continue
            if not start:
                return token
            pair = (path[start], token)
            apart = known.get(pair)
            if apart is None:
                apart = known[pair] = self.vocabulary.stay_apart(*pair)
            if apart:
                return token
        raise ValueError(f"the vocabulary has no token for byte {word[end - 1]}")

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """Ids of distinct words as 32-bit integers, one after another."""
        if len(self.neighbours) > REMEMBERED:
            self.neighbours.clear()
        sizes, encoded, path, before = self.sizes, {}, [-1], b""
        for text in sorted(words):
            word, shared = text.encode(), 0
            for ours, theirs in zip(word, before):
                if ours != theirs:
                    break
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                path.append(self._last_token(word, end, path))
            ids, end = [], len(word)
            while end:
                ids.append(path[end])
                end -= sizes[path[end]]
            ids.reverse()
            encoded[text], before = array("i", ids).tobytes(), word
        return encoded


class TrieEncoder:
    """Encodes texts as the ``tokenizers`` library does, each distinct word once."""

    def __init__(self, vocabulary: Vocabulary):
        self.trie = WordTrie(vocabulary)
        self.words: dict[str, bytes] = {}
        self.pre_tokens = regex.compile(PRE_TOKEN)
        self.special = {content: array("i", [i]).tobytes() for content, i in vocabulary.special.items()}
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.border = regex.compile(f"({'|'.join(longest_first)})") if longest_first else None

    def split(self, text: str) -> list[str]:
        """Pre-tokens, and the special strings between them."""
        if not self.border:
            return self.pre_tokens.findall(text)
        parts = self.border.split(text)
        if len(parts) == 1:
            return self.pre_tokens.findall(text)
        return list(chain.from_iterable([part] if at % 2 else self.pre_tokens.findall(part)
                                        for at, part in enumerate(parts)))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        self.words |= self.special
        self.words |= self.trie.encode(set().union(*split).difference(self.words))
        ids = self.words.__getitem__
        return [b"".join(map(ids, words)) for words in split]


def encode_texts(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every text, as ``ids array<int>``.

    One row per input row, repeated rows and null ids included; other columns
    are left out.  A null or empty text gives no ids.  Special strings inside a
    text become their special token, as the library does by default; no others
    are added.
    """
    vocabulary = Vocabulary(read_tokenizer(tokenizer_path))
    schema = pa.schema([("id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def worker():
        encoder = TrieEncoder(vocabulary)

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            encoded = encoder.encode(batch.column(1).to_pylist())
            ends = np.cumsum([0] + [len(e) // 4 for e in encoded])
            ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
            return record_batch(schema, [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)])

        return encode

    rows = docs.select(F.col(id_col).cast("long"), whole_text(text_col))
    return map_slices(rows, worker, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded string``, the text that a row's ``ids`` stand for.

    Special tokens are written out.  Bytes that are not UTF-8, as ids put
    together by hand can give, become replacement characters.
    """
    token_bytes = Vocabulary(read_tokenizer(tokenizer_path)).bytes
    schema = pa.schema([("id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def worker():
        def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [b"".join(map(token_bytes.__getitem__, ids)).decode(errors="replace")
                     for ids in batch.column(1).to_pylist()]
            return record_batch(schema, [batch.column(0), batch.column(1).cast(schema.field("ids").type), texts])

        return decode

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    return map_slices(rows, worker, "id long, ids array<int>, decoded string").withColumnRenamed("id", id_col)
