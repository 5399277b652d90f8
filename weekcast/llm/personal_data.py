"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns give the base spans.  A character tagger, trained from labelled
spans, reads overlapping windows and adds forms that the patterns miss, such as
a phone number without a country code.  It never removes a base span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import map_slices, record_batch, whole_text
from weekcast.llm.tagger import OUTSIDE, Tagger, symbols
from weekcast.session import ship_with_tasks

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]

WINDOW, STRIDE = 64, 32
#: No kind is written without one of these, so windows without them hold nothing.
TRIGGER = re.compile("[0-9@]")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, leftmost first, in linear time.

    Each match has one @, so every @ is looked at once: its local part reaches
    back to the last match or the first character that cannot belong to it.
    """
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text[start - 1]):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield "email", start, free
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then start; a match that fails its check is dropped."""
    found = list(emails(text))
    if not re.search("[0-9]", text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_byte(p) for p in m.group().split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if 16 <= len(number := digits(m.group())) <= 19 and luhn(number)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m.group())) <= 15]


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged span holds what its kind needs, however it is written."""
    number = digits(text)
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@.]+", text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(_byte(p) for p in parts)
    if kind == "card":
        return 16 <= len(number) <= 19 and luhn(number)
    return 8 <= len(number) <= 15 and bool(re.fullmatch(r"[0-9()][0-9() ./-]*[ )./-][0-9() ./-]*[0-9]", text))


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a trigger."""
    last = max(0, len(text) - 1) // STRIDE
    return sorted({j * STRIDE for m in TRIGGER.finditer(text)
                   for j in (m.start() // STRIDE - 1, m.start() // STRIDE) if 0 <= j <= last})


def surroundings(text: str, margin: int = 64) -> Iterator[str]:
    """The text around each trigger that the part before does not hold yet."""
    found = TRIGGER.search(text)
    while found:
        end = found.start() + 2 * margin
        yield text[max(0, found.start() - margin):end]
        found = TRIGGER.search(text, end)


def _padded(text: str, start: int) -> list[int]:
    found = symbols(text[start:start + WINDOW])
    return found + [0] * (WINDOW - len(found))


class PersonalData:
    """Finds personal data with the patterns and a trained tagger."""

    def __init__(self, tagger: Tagger):
        self.tagger = tagger

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """Base spans and added spans of each text."""
        starts = [(i, s) for i, text in enumerate(texts) for s in windows(text)]
        tags: dict[int, np.ndarray] = {}
        for at in range(0, len(starts), 512):
            part = starts[at:at + 512]
            decoded = self.tagger.decode(np.array([_padded(texts[i], s) for i, s in part]))
            for (i, s), own in zip(part, decoded, strict=True):
                whole = tags.setdefault(i, np.zeros(len(texts[i]), np.int8))
                # where windows overlap, the one that sees more on both sides decides
                a, b = (0 if s == 0 else STRIDE // 2), WINDOW - STRIDE // 2
                b = len(whole) - s if s + WINDOW >= len(whole) else b
                whole[s + a:s + b] = own[a:max(a, b)]
        result = []
        for i, text in enumerate(texts):
            base = base_spans(text)
            result.append((base, list(self._added(text, tags[i], base)) if i in tags else []))
        return result

    def _added(self, text: str, tags: np.ndarray, base: list[Span]) -> Iterator[Span]:
        inside = np.flatnonzero(tags != OUTSIDE)
        for run in np.split(inside, np.flatnonzero(np.diff(inside) > 1) + 1) if len(inside) else []:
            begins = [int(p) for p in run if tags[p] % 2] or [int(run[0])]
            for start, end in zip(begins, begins[1:] + [int(run[-1]) + 1], strict=True):
                kind = KINDS[(int(tags[start]) - 1) // 2]
                alone = all(end <= a or b <= start for _, a, b in base)
                if alone and plausible(kind, text[start:end]):
                    yield kind, start, end


def training_windows(texts: list[str], spans: list[list[Span]]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of labelled texts as symbols and tags."""
    ids, gold = [], []
    for text, labelled in zip(texts, spans, strict=True):
        tags = np.zeros(len(text) + WINDOW, int)
        for kind, start, end in labelled:
            tags[start:end] = 2 * KINDS.index(kind) + 2
            tags[start] -= 1
        for start in windows(text):
            ids.append(_padded(text, start))
            own = tags[start:start + WINDOW].copy()
            if own[0] and own[0] % 2 == 0:  # a span cut by the window begins with it
                own[0] -= 1
            gold.append(own)
    return np.array(ids, int).reshape(-1, WINDOW), np.array(gold, int).reshape(-1, WINDOW)


#: How the same data is also written; the tagger learns these next to the forms it is shown.
REWRITTEN = {
    "phone": lambda s: re.sub(r"^\+[0-9]+[ .-]?", "", s),
    "card": lambda s: ".".join(re.findall("[0-9]{1,4}", digits(s))),
    "ip": lambda s: s.replace(".", " . "),
}


def rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with each span in its other form, and where the spans are then."""
    out, moved, done = [], [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < done:
            continue
        out.append(text[done:start])
        at, form = sum(map(len, out)), REWRITTEN.get(kind, str)(text[start:end])
        moved.append((kind, at, at + len(form)))
        out.append(form)
        done = end
    return "".join([*out, text[done:]]), moved


def fit_tagger(docs: DataFrame, *, text_col: str = "text", max_texts: int = 1_500, steps: int = 300) -> Tagger:
    """Train the tagger on at most ``max_texts`` passages that hold a digit or an @.

    Their base spans are the labels, each passage once as it stands and once
    with its spans in another usual form.
    """
    schema = pa.schema([("text", pa.string())])

    def worker():
        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            return record_batch(schema, [[p for t in batch.column(0).to_pylist() for p in surroundings(t)]])

        return cut

    holding = docs.select(whole_text(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    parts = map_slices(holding, worker, "text string").distinct()
    texts = [r.text for r in parts.orderBy(F.xxhash64("text"), "text").limit(max_texts).collect()]
    labelled = [(t, base_spans(t)) for t in texts]
    labelled += [rewritten(t, s) for t, s in labelled if s]
    tagger = Tagger(len(KINDS))
    ids, gold = training_windows([t for t, _ in labelled], [s for _, s in labelled])
    if len(ids):
        tagger.fit(ids, gold, steps=steps)
    return tagger


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in
                    sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def personal_data(docs: DataFrame, tagger: Tagger, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``base_spans`` and ``spans`` (all) of every text, as ``kind:start:end`` joined by commas.

    Positions count characters, ends are exclusive.  One row per input row; a
    null text counts as empty and has no spans.
    """
    schema = pa.schema([("id", pa.int64()), ("base_spans", pa.string()), ("spans", pa.string())])

    def worker():
        finder = PersonalData(tagger)

        def find(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = finder.find(batch.column(1).to_pylist())
            return record_batch(schema, [batch.column(0), [written(b) for b, _ in found],
                                         [written(b + a) for b, a in found]])

        return find

    rows = docs.select(F.col(id_col).cast("long"), whole_text(text_col))
    return map_slices(rows, worker, "id long, base_spans string, spans string").withColumnRenamed("id", id_col)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span, overlapping ones together, replaced by its kind in brackets."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(tagger: Tagger, text: str | Column) -> Column:
    """The text with personal data masked; null stays null."""
    ship_with_tasks()

    def mask(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = PersonalData(tagger)
        for part in parts:
            texts = part.fillna("").tolist()
            found = finder.find(texts)
            yield pd.Series([masked(t, b + a) for t, (b, a) in zip(texts, found, strict=True)], dtype=object)

    mask.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), F.pandas_udf(mask, "string")(column))
