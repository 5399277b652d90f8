"""Packing of documents into training sequences by best-fit decreasing.

Longer documents are cut into full sequences.  What is left over, one piece a
document at most, is packed longest first, each piece into the open sequence
with the least room that still holds it.  A segment tree over the possible
remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, filterfalse, islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.llm.common import map_slices, record_batch, staged, whole_text
from weekcast.session import ship_with_tasks

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 1_000_000

#: White space as the tokenizers' patterns see it; str.split() also takes the four separators after it.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Not "<", "|" and ">", which could close one of the tokenizer's special strings.
ENDING = ".,;:!?#$%&*+-=/()[]{}\"'"


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space, word by word.

    No token crosses white space, so each distinct word is encoded once a task.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        return re.findall(f"[^{SPACE}]+", text) if SEPARATORS.search(text) else text.split()

    def learn(self, words: list[str]) -> None:
        """Encode the words not met before.

        Closing punctuation after a letter is a token run of its own, and ASCII
        letters are lower-cased anyway, so ``Word,`` and ``word`` share one encoding.
        """
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.stems.clear()
        stems, tails = [], []
        for word in words:
            stem = word.rstrip(ENDING)
            if stem and stem.lower()[-1].isalpha():  # lower case can end in a combining mark, which joins what follows
                stems.append(stem.lower() if stem.isascii() and "<|" not in stem else stem)
                tails.append(word[len(stem):])
            else:
                stems.append(word)
                tails.append("")
        unknown = set(filterfalse(self.stems.__contains__, chain(stems, tails)))
        letters = list(filter(str.isalpha, unknown))
        self.stems.update(zip(letters, self._encode_letters(letters), strict=True))
        others = list(unknown.difference(letters))
        self.stems.update(zip(others, self._encode_one_by_one(others), strict=True))
        ids = self.stems.__getitem__
        self.words.update(zip(words, map(add, map(ids, stems), map(ids, tails)), strict=True))

    def _encode_one_by_one(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, many at a time: each ends with its one token that closes a word."""
        result = []
        for at in range(0, len(words), 512):
            part = words[at:at + 512]
            joined = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0]
            ids = np.array(joined.ids, np.uint32)
            ends = (4 * (np.flatnonzero(self.closing[ids]) + 1)).tolist()
            packed = ids.tobytes()
            result += ([packed[a:b] for a, b in zip([0, *ends], ends, strict=False)] if len(ends) == len(part)
                       else self._encode_one_by_one(part))
        return result

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers, one after another."""
        split = [self.split(t) for t in texts]
        words = list(chain.from_iterable(split))
        ids = list(map(self.words.get, words))
        gaps = [at for at, found in enumerate(ids) if found is None]
        self.learn(list({words[at] for at in gaps}))
        for at in gaps:
            ids[at] = self.words[words[at]]
        rest = iter(ids)
        return [b"".join(islice(rest, len(part))) for part in split]


def read_word_tokenizer(path: str) -> str:
    """The content of a tokenizer file that lower-cases and drops white space; any other kind is refused."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    steps = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
    if "Lowercase" not in steps or not spec["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path} is not a tokenizer of lower-case words")
    return content


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, *, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """The pieces of at most ``capacity`` ids that each document is cut into.

    A document is its text's ids and then ``end_id``, so an empty or null text
    is one piece of one id.  ``ids_crc32`` is over the piece's little-endian ids.
    """
    content = read_word_tokenizer(tokenizer_path)
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    closing, width = array("I", [end_id]).tobytes(), 4 * capacity

    def worker():
        encoder = WordEncoder(content)

        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()),
                                strict=True):
                ids += closing
                rows += [(key, at // width, at // 4, len(part) // 4, zlib.crc32(part))
                         for at in range(0, len(ids), width) for part in [ids[at:at + width]]]
            return record_batch(schema, [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 5)

        return cut

    cut = map_slices(docs.select(F.col(id_col).cast("long"), whole_text(text_col)), worker,
                     "id long, piece int, start long, length long, ids_crc32 long")
    return cut.withColumnRenamed("id", id_col)


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree.

    Sequences with the same room and neighbouring numbers are held together, as
    (first, how many).  Leaf ``c`` counts the entries with room for exactly
    ``c`` more ids, and every inner node the sum of its two children.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.at: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def put(self, room: int, first: int, many: int) -> None:
        if room and many:
            self.at[room].append((first, many))
            self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = self.size + room
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The tightest room that holds ``length`` more ids, with the sequences of one of its entries."""
        node = self.size + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, *self.at[room].pop()


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where best-fit decreasing puts pieces, given how many there are of each length.

    A row (length, from, each, sequence, offset) says that from number ``from``
    on, ``each`` pieces of that length at a time go into one sequence, from
    ``sequence`` on and from ``offset`` in it, up to the length's next row.
    Pieces of one length fill a sequence one after another: what the first has
    left is the tightest room for the next.
    """
    tree, places, opened = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        placed, many = 0, counts[length]
        while placed < many:
            room, first, held = tree.take(length) or (capacity, opened, -(-(many - placed) // (capacity // length)))
            opened = max(opened, first + held)
            each = room // length
            places.append((length, placed, each, first, capacity - room))
            whole, rest = divmod(min(many - placed, held * each), each)
            tree.put(room - each * length, first, whole)
            tree.put(room - rest * length, first + whole, 1 if rest else 0)
            tree.put(room, first + whole + (rest > 0), held - whole - (rest > 0))
            placed += whole * each + rest
    return places


def number_by_length(pieces: DataFrame) -> DataFrame:
    """Adds ``number``, from 0 without gaps among the pieces of each length; ``row`` must hold row numbers.

    Rows are numbered within each part of the table, and the parts one after
    another, so that a very frequent length needs no task of its own.
    """
    parts = pieces.withColumn("part", F.shiftright("row", 33))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("part", "length").count().select(
        "part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part", "length").orderBy("row")) - 1
    return (parts.withColumn("within", within).join(before, ["part", "length"])
            .withColumn("number", F.col("before") + F.col("within")).select(*pieces.columns, "number"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length``.

    Full pieces are sequences of their own.  For all others together, best-fit
    decreasing is run once over the number of pieces of each length, of which
    there are fewer than ``capacity``; each piece then looks up its place.
    """
    ship_with_tasks()
    numbered = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    full = numbered.where(F.col("length") == capacity)
    rest = numbered.where(F.col("length") < capacity)
    counts = {row["length"]: row["count"] for row in rest.groupBy("length").count().collect()}
    places = np.array(sorted(best_fit_decreasing(counts, capacity)), np.int64).reshape(-1, 5)
    keys, names = places[:, 0] << 48 | places[:, 1], numbered.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            found = places[np.searchsorted(keys, length << 48 | number, "right") - 1]
            later = number - found[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(found[:, 3] + later // found[:, 2]),
                 pa.array(found[:, 4] + later % found[:, 2] * length)], [*names, "sequence_id", "offset"])

    schema = T.StructType(list(numbered.schema)).add("sequence_id", "long").add("offset", "long")
    packed = number_by_length(rest).mapInArrow(place, schema)
    alone = full.withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})
    return packed.unionByName(alone).drop("row")


def pack_documents(docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every piece of every document, with its sequence and its place there.

    One row per piece; repeated rows are packed as often as they occur, and an
    empty table gives no rows.  Sequence ids are unique but not consecutive.
    """
    return pack(token_pieces(docs, tokenizer_path, capacity, id_col=id_col, text_col=text_col), capacity)
