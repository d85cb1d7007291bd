"""The document operators applied to the tables of a folder.

Each job takes ``(spark, tables_dir)``, works on all rows of its table and
returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_location
from ..sources.tables import read_table
from . import (embedding_dedup, fingerprints, language_id, minhash_dedup, mixing, pieces, quality, ranked_search,
               sharding, substring_dedup, toxicity, web_archive, whitening)

SHARDS = 24
LINK_PERCENT = 85
#: Words of a repeated run; with segments of 12 words at both ends, every repeated passage of 50 words holds one.
PASSAGE_WORDS = 25
MODEL_FILE = "piece_bpe_32k.model"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def part_of(id_col: str, parts: int):
    """Number of the part, by checksum of the id's text, that a document belongs to."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def piece_model(spark: SparkSession, folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return pieces.read_model(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{MODEL_FILE}")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a 150 % mix of all sources takes."""
    mixed = mixing.mix_to_weights(documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, their places, and the text they decode to."""
    encoded = pieces.encode_documents(documents(spark, tables_dir), piece_model(spark))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), F.sha2("spans", 256).alias("spans_sha256"))


def shuffle_into_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards in random order and list where each one lies."""
    shards = sharding.write_shuffled_shards(documents(spark, tables_dir), fresh_location(spark, "document_shards"), SHARDS)
    return shards.select("doc_id", sharding.row_bytes("text").alias("size"),
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.95."""
    return embedding_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that occurred before."""
    cut = substring_dedup.remove_repeated_passages(documents(spark, tables_dir), min_words=PASSAGE_WORDS)
    return cut.select("doc_id", "text", "removed_sentences")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, tables_dir)
    held_out = part_of("doc_id", 4) == 2
    model = language_id.train_tagger(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def predict_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, learned from four fifths of the labels."""
    docs = documents(spark, tables_dir)
    held_out = part_of("doc_id", 5) == 0
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 % or more."""
    return minhash_dedup.near_duplicates(documents(spark, tables_dir), min_percent=LINK_PERCENT)


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.fingerprint_documents(documents(spark, tables_dir))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, learned from rules of thumb."""
    docs = documents(spark, tables_dir)
    return quality.score_quality(docs, quality.train_quality(docs))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their eight main components, at unit variance."""
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    found = F.explode(F.arrays_zip("whitened", "explained", F.sequence(F.lit(1), F.size("whitened")).alias("component")))
    return white.filter(F.size("whitened") > 0).select("*", found.alias("found")).select(
        "vec_id", "found.component", "n", F.col("deviation").try_cast("long").alias("deviation"), "found.whitened",
        "found.explained", "identity_error")


def rank_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what the corpus gives away."""
    return ranked_search.search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and read them back through the capture index."""
    pages = read_table(spark, tables_dir, "pages")
    captures = web_archive.write_archives(pages, fresh_location(spark, "web_archives"))
    directory = web_archive.build_index(captures, fresh_location(spark, "capture_index"))
    records = web_archive.read_records(web_archive.look_up(directory, pages), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
