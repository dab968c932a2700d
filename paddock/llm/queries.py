"""Jobs over the stored tables: one per operator, each over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import alignment, bpe, dedup, huffman, jaccard, language, lines, mixing, negatives, quality, repeats, toxicity, warc
from paddock.llm.tables import crc_rest, shared_folder

TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _tokenizer(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all texts as Huffman-coded token files and read them back: place, length and checksum of each document."""
    folder = shared_folder(spark)
    huffman.write_token_files(_documents(spark, tables), _tokenizer(), folder)
    return huffman.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return dedup.exact_copies(_documents(spark, tables))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix with weights 5, 2 and 1 takes of each document."""
    return mixing.mix_sources(_documents(spark, tables))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of all texts by byte-pair merging and the texts decoded from them, as digests."""
    encoded = bpe.encode_documents(_documents(spark, tables).select("doc_id", "text"), _tokenizer())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and merge their captures into one ordered index."""
    folder = shared_folder(spark) + "/archives"
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder, captured_at="2025-01-01T00:00:00Z")
    return warc.capture_histories(warc.read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "offset")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds too; a digest of what is left."""
    left = repeats.remove_repeats(_documents(spark, tables))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove long lines that five documents or more have, but for one; a digest of what is left."""
    left = lines.drop_common_lines(_documents(spark, tables))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer meet in every text."""
    found = alignment.align_digests(_documents(spark, tables), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return found.withColumnRenamed("groups", "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, after a seventh of the labels is moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))

    def whole(x: Column) -> Column:
        x = 256 * x.cast("double")
        return F.when(F.abs(x) < 2.0**62, F.floor(x).cast("double")).otherwise(x)

    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select(F.col("vec_id").alias("id"), label.alias("label"), F.transform("embedding", whole).alias("vector"))
    return negatives.hard_negatives(rows, rows.where("id % 50 = 0").select("id"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every text, learned from four fifths of the documents."""
    docs = _documents(spark, tables).select("doc_id", "text", "lang", (crc_rest(F.col("doc_id"), 5) == 0).alias("held_out"))
    model = language.train(docs.where("not held_out").select("text", "lang"))
    return language.identify_language(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")


def toxic_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every text, learned from two thirds of the labels; 0.7 and more counts as toxic."""
    docs = _documents(spark, tables).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs, labels.where(crc_rest(F.col("doc_id"), 3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (crc_rest(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of five words."""
    return jaccard.near_duplicates(_documents(spark, tables))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents the fixed and the certified quality rules keep."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    return quality.quality_rules(_documents(spark, tables), labels)
