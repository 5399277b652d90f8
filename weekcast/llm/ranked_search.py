"""Ranked lexical search of all documents for a set of queries.

Documents are read once, for their counts of the queries' terms; the counts
are written, and all scores come from them.  A task indexes its documents in
segments and answers every query on each: the short posting lists are summed
into one list of documents and scores, which then takes part as a single
bounded iterator when the long lists are gone through document by document,
passing over documents that cannot reach the best ones found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import map_slices, record_batch, staged, whole_text
from weekcast.session import ship_with_tasks

#: Queries answered in one pass over the written counts.
QUERIES = 5_000

#: Postings of one segment of the index.
SEGMENT = 2_000_000

#: Neighbouring documents looked at together when lists are gone through.
STRIDE = 4_096

#: Bytes that separate terms become spaces, and A-Z lower case: terms are ASCII letters, digits and all that is not ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order, repeats included; a null text has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts): all terms of each document that has any, and the numbers and counts of known ones."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int32()))])

    def worker():
        number = {term: i for i, term in enumerate(vocabulary)}
        known = number.keys()

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = terms(text)
                if found:
                    counted = Counter(found)
                    ours = counted.keys() & known
                    rows.append((key, len(found), [number[t] for t in ours], [counted[t] for t in ours]))
            return record_batch(schema, [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 4)

        return count

    return map_slices(docs.select(F.col(id_col).cast("long"), whole_text(text_col)), worker,
                      "id long, n long, terms array<int>, counts array<int>")


class Best:
    """The ``k`` best documents of one query: highest score, then smallest id, null ids last."""

    def __init__(self, k: int):
        self.k = k
        self.scores = np.empty(0, np.int64)
        self.rows: list[tuple[bool, int]] = []
        self.least = 1

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        scores = np.concatenate([self.scores, scores])
        ids = np.concatenate([np.array([i for _, i in self.rows], np.int64), ids])
        missing = np.concatenate([np.array([m for m, _ in self.rows], bool), missing])
        best = np.lexsort([ids, missing, -scores])[:self.k]
        self.scores = scores[best]
        self.rows = list(zip(missing[best].tolist(), ids[best].tolist(), strict=True))
        if len(best) == self.k:
            self.least = max(1, int(self.scores[-1]))


class Segment:
    """Posting lists of some documents: for each term, where its documents stand and what each adds to a score."""

    def __init__(self, table: pa.Table, weights: np.ndarray, per_document: tuple[int, int]):
        n_docs, n_terms = per_document
        self.missing = np.asarray(table["id"].is_null())
        self.ids = table["id"].fill_null(0).to_numpy()
        self.size = len(self.ids)
        listed = table["terms"].combine_chunks()
        numbers = listed.flatten().to_numpy()
        counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        places = np.repeat(np.arange(self.size, dtype=np.int32), listed.value_lengths().to_numpy())
        length = 10 + 90 * table["n"].to_numpy() * n_docs // n_terms
        added = weights[numbers] * (1_000_000_000 * counts // (1000 * counts + 8 * length[places]))
        order = np.argsort(numbers, kind="stable")
        self.places, self.added = places[order], added[order]
        self.starts = np.searchsorted(numbers[order], np.arange(len(weights) + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.places[part], self.added[part]

    def search(self, query: list[int], best: Best) -> None:
        """Add this segment's best documents for a query of distinct terms."""
        lists = sorted((self.postings(t) for t in query), key=lambda p: len(p[0]))
        lists = [p for p in lists if len(p[0])]
        if not lists:
            return
        sizes = np.cumsum([len(places) for places, _ in lists])
        short = max(1, int(np.searchsorted(sizes, self.size // 4, "right")))
        iterators = [_summed(lists[:short]), *lists[short:]]
        bounds = [int(added.max()) for _, added in iterators]
        order = np.argsort(bounds, kind="stable")
        self._by_document([iterators[i] for i in order], np.cumsum([0] + [bounds[i] for i in order]), best)

    def _by_document(self, iterators: list[tuple[np.ndarray, np.ndarray]], reach: np.ndarray, best: Best) -> None:
        """Go through iterators in ascending order of their bounds; ``reach[i]`` is what the first ``i`` can add.

        Documents that only stand in the first lists, whose bounds together stay
        below the least score wanted, are never looked at; in those lists the
        others are looked up, the list of the highest bound first, for as long
        as they can still reach that score.
        """
        at = 0
        while at < self.size and reach[-1] >= best.least:
            led = int(np.searchsorted(reach, best.least)) - 1
            leading = [(places, added, int(np.searchsorted(places, at))) for places, added in iterators[led:]]
            at = min((int(places[head]) for places, _, head in leading if head < len(places)), default=self.size)
            ends = [int(np.searchsorted(places, at + STRIDE)) for places, _, _ in leading]
            parts = [(places[head:end], added[head:end]) for (places, added, head), end
                     in zip(leading, ends, strict=True) if end > head]
            if parts:
                self._complete(*_summed(parts), iterators[:led], reach, best)
            at += STRIDE

    def _complete(self, places: np.ndarray, scores: np.ndarray, others: list[tuple[np.ndarray, np.ndarray]],
                  reach: np.ndarray, best: Best) -> None:
        """Look documents up in the ``others``, while they can still get among the best, and keep those that do."""
        for i in range(len(others) - 1, -1, -1):
            able = scores + reach[i + 1] >= best.least
            places, scores = places[able], scores[able]
            listed, added = others[i]
            found = np.minimum(np.searchsorted(listed, places), len(listed) - 1)
            scores = scores + np.where(listed[found] == places, added[found], 0)
        able = scores >= best.least
        if able.any():
            best.add(scores[able], self.ids[places[able]], self.missing[places[able]])


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One posting list with the sums of several."""
    if len(lists) == 1:
        return lists[0]
    places = np.concatenate([p for p, _ in lists])
    low = int(places.min())
    sums = np.zeros(int(places.max()) - low + 1, np.int64)
    present = np.zeros(len(sums), bool)
    for p, added in lists:
        sums[p - low] += added
        present[p - low] = True
    found = np.flatnonzero(present)
    return (found + low).astype(np.int32), sums[found]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A task's rows in tables of about ``SEGMENT`` postings."""
    waiting, postings = [], 0
    for batch in batches:
        waiting.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= SEGMENT:
            yield pa.Table.from_batches(waiting)
            waiting, postings = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _answer(counts: DataFrame, queries: list[list[int]], weights: np.ndarray, sizes: tuple[int, int],
            top: int) -> DataFrame:
    """(query, id, score): each task's best documents for every query."""
    ship_with_tasks()
    schema = pa.schema([("query", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        for part in _segments(batches):
            segment = Segment(part, weights, sizes)
            for query, found in zip(queries, best, strict=True):
                segment.search(query, found)
        rows = [(q, None if missing else key, score) for q, found in enumerate(best)
                for (missing, key), score in zip(found.rows, found.scores.tolist(), strict=True)]
        if rows:
            yield record_batch(schema, [list(c) for c in zip(*rows, strict=True)])

    return counts.mapInArrow(search, "query int, id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, *, top: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query id, rank, document id, score): the ``top`` highest-scoring documents of every query.

    Equal scores go by ascending id, null ids last.  A query's term counts once,
    documents without any term of it are left out, and so are queries that
    nothing answers.  Repeated rows of either table are rows of their own.  The
    queries are gathered on the driver in blocks of ``QUERIES``.
    """
    spark = docs.sparkSession
    answers = None
    rows = queries.select(F.col(query_id), F.col(query_text)).toLocalIterator()
    for block in batched(rows, QUERIES):
        wanted = [set(terms(text)) for _, text in block]
        vocabulary = sorted(set().union(*wanted))
        number = {term: i for i, term in enumerate(vocabulary)}
        counts = staged(term_counts(docs, vocabulary, id_col, text_col), "term_counts")
        n_docs, n_terms = counts.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()],
                           np.int64)
        found = _answer(counts, [[number[t] for t in query] for query in wanted], weights, (n_docs, max(1, n_terms)),
                        top)
        place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)],
                                      f"query int, name {queries.schema[query_id].dataType.simpleString()}")
        part = ranked.join(F.broadcast(names), "query").select(
            F.col("name").alias(query_id), "rank", F.col("id").alias(id_col), "score")
        answers = part if answers is None else answers.unionByName(part)
    if answers is None:
        kind = queries.schema[query_id].dataType.simpleString()
        return spark.createDataFrame([], f"{query_id} {kind}, rank int, {id_col} long, score long")
    return answers
