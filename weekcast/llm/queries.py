"""Corpus jobs over a folder that holds ``documents`` and ``labels`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import (
    byte_bpe,
    exact_dedup,
    order_minhash,
    packing,
    periodic_runs,
    personal_data,
    prefix_bpe,
    ranked_search,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    toxicity,
)

#: Score from which a text counts as toxic.
TOXIC = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).drop("text_hash")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that has not seen the held-out third of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(labels))
    scored = docs.select("doc_id", toxicity.held_out("doc_id").alias("held_out"),
                         toxicity.toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which go over 512 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-MinHash fingerprints of every document and of its half-replaced form."""
    return order_minhash.compare_neighbours(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail or IP addresses, card or phone numbers.

    The counts and ``base_sha256`` are of the spans found by fixed patterns;
    ``spans`` also has those that the tagger adds.
    """
    docs = _table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.fit_tagger(docs))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    cleaned = repeated_passages.repeated_passages(_table(spark, folder, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, and which one of each stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents")).drop("text_hash")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    sharded = sharding.shard_records(_table(spark, folder, "documents"), 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def trie_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, encoded along a trie of words, and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    decoded = prefix_bpe.decode_ids(prefix_bpe.encode_texts(_table(spark, folder, "documents"), path), path)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return ranked_search.ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its run of most periods, and digests of all runs and of what is left."""
    found = periodic_runs.periodic_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"),
                                                    (-r["start"]).alias("start"), (-r["period"]).alias("period"),
                                                    r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.array_max(ranked))
    start, period = -F.col("best.start"), -F.col("best.period")
    return best.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"),
                       F.col("best.length").alias("length"), period.alias("period"),
                       F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
