"""Exact duplicates by deterministic block naming.

Each text is cut into fixed-size blocks, and the distinct blocks are sorted
into integer names.  Adjacent names are then paired and the distinct pairs
named in the same way, until one name is left for the whole text.  Two texts
get the same name exactly when they are the same text: names stand for
contents, not for hashes of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import join_groups, staged, whole_text

#: The white space that does not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def _blocks(text: Column, size: int) -> Column:
    """The text in blocks of ``size`` characters; an empty text is one empty block."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(F.length(text) == 0, F.array(F.lit(""))).otherwise(cut)


def _named(distinct: DataFrame, keys: list[str], stage: str) -> DataFrame:
    """Rows with distinct keys in sorted order, each with a unique integer ``name``."""
    ordered = distinct.sort(*keys).withColumn("name", F.monotonically_increasing_id())
    return staged(ordered, stage)


def _block_names(texts: DataFrame, size: int, block_hash: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """Names of all distinct blocks, and the blocks whose hash another block shares.

    Text is shuffled once, to find the distinct blocks.  From then on a block
    is known by its hash and its ``variant``: 1, or its place among the
    distinct blocks that happen to share the hash.
    """
    distinct = (texts.select(F.explode(_blocks(F.col("text"), size)).alias("block")).groupBy("block")
                .agg(F.count("*").alias("uses")))
    hashes = staged(distinct.select(block_hash(F.col("block")).alias("hash"), "uses").groupBy("hash")
                    .agg(F.count("*").alias("variants"), F.sum("uses").alias("uses")), "block_hashes")
    variants = hashes.select("hash", "uses", F.explode(F.sequence(F.lit(1).cast("long"), "variants")).alias("variant"))
    shared = hashes.where("variants > 1").select("hash")
    if shared.isEmpty():
        clashes = shared.select("hash", F.lit("").alias("block"), F.lit(1).cast("long").alias("variant"))
    else:
        order = Window.partitionBy("hash").orderBy("block")
        clashes = staged(distinct.drop("uses").withColumn("hash", block_hash(F.col("block"))).join(shared, "hash")
                         .withColumn("variant", F.row_number().over(order).cast("long")), "block_clashes")
    return _named(variants, ["hash", "variant"], "block_names"), clashes


def name_texts(texts: DataFrame, *, block_chars: int = 4096,
               block_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Identity of each text: ``row``, ``level`` and ``name``.

    ``texts`` has a unique ``row`` and a ``text`` that is never null.  ``level``
    is the number of pairings; texts are equal when level and name both are.
    """
    names, clashes = _block_names(texts, block_chars, block_hash)
    cut = texts.select("row", _blocks(F.col("text"), block_chars).alias("blocks"))
    hashed = cut.select("row", F.size("blocks").alias("n"),
                        F.posexplode(F.transform("blocks", lambda b: block_hash(b))).alias("i", "hash"))
    if clashes.isEmpty():
        known = hashed.withColumn("variant", F.lit(1).cast("long"))
    else:
        spelled = cut.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "block"))
        known = (spelled.withColumn("hash", block_hash(F.col("block"))).join(clashes, ["hash", "block"], "left")
                 .select("row", "n", "i", "hash", F.coalesce("variant", F.lit(1)).cast("long").alias("variant")))
    items = staged(join_groups(staged(known, "hashed_blocks"), names, ["hash", "variant"], "uses")
                   .select("row", "n", "i", "name"), "named_blocks")
    longest = items.agg(F.max("n")).first()[0] or 1
    identities, level = [], 0
    while True:
        whole = items.where(F.col("n") == 1)
        identities.append(whole.select("row", F.lit(level).alias("level"), "name"))
        if longest == 1:
            break
        pairs = (items.where(F.col("n") > 1)
                 .groupBy("row", F.floor((F.col("n") + 1) / 2).cast("int").alias("n"),
                          F.floor(F.col("i") / 2).cast("int").alias("i"))
                 .agg(F.max(F.when(F.col("i") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("i") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")))
        pairs = staged(pairs, "name_pairs")
        names = _named(pairs.groupBy("left", "right").agg(F.count("*").alias("uses")), ["left", "right"], "pair_names")
        items = staged(join_groups(pairs, names, ["left", "right"], "uses").select("row", "n", "i", "name"), "named_pairs")
        longest, level = (longest + 1) // 2, level + 1
    result = identities[0]
    for more in identities[1:]:
        result = result.unionByName(more)
    return result


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 4096,
                     block_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when they are the same after all white space is deleted; a
    null text counts as empty.  Of a group stays the row with the most
    characters in its original text, then the smallest id; a null id comes
    last, and of wholly repeated rows exactly one stays.  One row per input
    row: the id, ``keep_id``, ``group_size``, ``kept``, the normalised text's
    ``text_sha256`` and the original text's ``text_hash``.
    """
    text = whole_text(text_col)
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("original"))
    # Another read of the source could number its rows differently, so the texts are written along with their numbers.
    numbered = staged(source.select("row", "id", F.length("original").alias("n_chars"),
                                    F.xxhash64("original").alias("text_hash"),
                                    normalised(F.col("original")).alias("text")), "texts")
    identities = name_texts(numbered.select("row", "text"), block_chars=block_chars, block_hash=block_hash)
    rows = numbered.select("row", "id", "n_chars", "text_hash", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"))
    known = staged(rows.join(identities, "row"), "identities")
    best = F.struct("n_chars", F.isnotnull("id"), -F.col("id"), -F.col("row"))
    groups = staged(known.groupBy("level", "name").agg(
        F.count("*").alias("rows"), F.count("*").alias("group_size"), F.max_by(F.struct("id", "row"), best).alias("keep")),
        "text_groups")
    return join_groups(known, groups, ["level", "name"], "rows").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "text_hash")
