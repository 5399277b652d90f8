"""Token counts per document, from pre-token frequencies.

A byte-level BPE vocabulary never merges across pre-tokens, so a document's
token count is the sum over its distinct pre-tokens of frequency times pieces.
Each task counts the pieces of a distinct pre-token once, joins them to the
frequencies of every document that uses it, and never keeps token ids.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import map_slices, record_batch, whole_text

#: The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pre-tokens whose piece counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


class PieceCounter:
    """Counts a text's tokens as the ``tokenizers`` library would produce them."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pre_tokens = regex.compile(PRE_TOKEN)
        added = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(sorted(added, key=len, reverse=True))) if added else None
        self.pieces: dict[str, int] = {}

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """Pre-token frequencies of a text, and how many special strings stand in it."""
        parts = self.added.split(text) if self.added else [text]
        found: Counter = Counter()
        for part in parts:
            found.update(self.pre_tokens.findall(part))
        return found, len(parts) - 1

    def learn(self, pre_tokens: set[str]) -> None:
        """Count the pieces of pre-tokens not met before."""
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        new = [p for p in pre_tokens if p not in self.pieces]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.pieces.update(zip(new, map(len, encoded), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        per_text = [self.frequencies(t) for t in texts]
        self.learn(set().union(*(found for found, _ in per_text)))
        pieces = self.pieces
        return [special + sum(n * pieces[p] for p, n in found.items()) for found, special in per_text]


def read_tokenizer(path: str) -> str:
    """A byte-level BPE tokenizer file's content; any other kind is refused."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    split = spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if spec["model"]["type"] != "BPE" or not plain or spec.get("normalizer"):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer without normalisation")
    return content


def token_counts(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per input row, repeated rows and null ids included.  A null text
    counts as empty: no bytes, no tokens.  Special strings inside a text count
    as one token each, as the library does by default; no others are added.
    """
    content = read_tokenizer(tokenizer_path)
    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def worker():
        counter = PieceCounter(content)

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            return record_batch(schema, [batch.column(0), batch.column(1),
                                         counter.count(batch.column(2).to_pylist())])

        return count

    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).cast("long"), F.octet_length(text).cast("long"), text)
    counted = map_slices(rows, worker, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
