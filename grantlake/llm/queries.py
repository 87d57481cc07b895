"""The text operators applied to a folder of Parquet tables.

Every function takes the session and the folder that holds ``documents``,
``labels`` or ``pages``, reads all of their rows and whole texts, and returns one
row per document, piece or page. Tokenizer files are looked up in
``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import fingerprints, html_content, ngram_model, packing, quality_classifier, quality_rules
from grantlake.llm import ranked_search, sentencepiece_scan, shards, simhash, warc_bundles
from grantlake.llm.common import id_remainder, read_table
from grantlake.session import new_run_folder


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sentencepiece_encoding(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into pieces and decode them again.

    (doc_id, n_tokens, ids_crc32 over the ids written with commas, restored:
    whether decoding gives the text back).
    """
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    encoded = sentencepiece_scan.encode(read_table(spark, tables, "documents"), model)
    ids = F.array_join("ids", ",").cast("binary")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"), "restored"
    )


def language_model_scores(spark: SparkSession, tables: str, order: int = 3) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    docs = read_table(spark, tables, "documents")
    model = ngram_model.train(docs.filter(id_remainder("doc_id", 7) != 2), order)
    return ngram_model.score(docs, model).select(
        "doc_id", (id_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_shards(spark: SparkSession, tables: str, shard_count: int = 8, map_path: str | None = None) -> DataFrame:
    """Place every document in one of ``shard_count`` shards of nearly equal bytes, by the slot map at ``map_path`` if given."""
    placed = shards.shard_by_bytes(read_table(spark, tables, "documents"), shard_count, map_path=map_path)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from labels of two thirds of the ids."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = quality_classifier.train(docs, labels.filter(id_remainder("doc_id", 3) != 1))
    return quality_classifier.with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Digest every document and the same text with its last third replaced, and compare them."""
    return fingerprints.compare_with_edits(read_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return html_content.extract_main_text(read_table(spark, tables, "pages"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, tables, "documents")).select(
        "doc_id", "fingerprint", "component_id"
    )


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.verdicts(read_table(spark, tables, "documents")).select("doc_id", "rules.*")


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the tokens of every document into sequences of at most 2048."""
    model = tokenizer_file("word_bpe_49k.json", tokenizers)
    return packing.pack_documents(read_table(spark, tables, "documents"), model)


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write every web page to a WARC archive in the shared folder, and list the records read back from it.

    (page_id, payload_bytes, payload_digest, record_type, refers_to, url).
    """
    return warc_bundles.archived_pages(read_table(spark, tables, "pages"), new_run_folder(spark, "warc"))


def benchmark_matches(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The documents that best match each benchmark item, to find passages that leaked into the corpus."""
    return ranked_search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), k)
