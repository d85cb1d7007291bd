"""From raw documents to training tokens, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``; its result is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns that they were given, whatever further ones
there are.  Ids are unique; where rows share an id or have none all the same,
they stay or go together, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstream.llm import jobs, language_id, minhash_dedup, mixing, pieces, substring_dedup
from quillstream.llm.materialize import written

#: Documents are kept if the pooled probability of their language reaches this.
MIN_LANGUAGE_SCORE = 0.4
SIMILAR_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that read like none of the corpus's languages.

    Where no document names its language, only those without letters go.
    """
    model = language_id.train_tagger(docs)
    if model is None:
        rejected = docs.filter(~language_id.has_letters("text"))
    else:
        found = language_id.identify_languages(docs, model)
        rejected = found.filter((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE))
    return docs.join(written(rejected.select("doc_id"), "rejected_documents"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = minhash_dedup.near_duplicates(docs, min_percent=SIMILAR_PERCENT)
    copies = written(groups.filter(~F.col("kept")).select("doc_id"), "near_copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occurred before; documents that held nothing else go."""
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}    # the documents may have a column removed_sentences
    text = names["text"]
    cut = substring_dedup.remove_repeated_passages(docs.toDF(*names.values()), id_col=names["doc_id"], text_col=text,
                                                   min_words=jobs.PASSAGE_WORDS)
    left = cut.filter((F.col("removed_sentences") == 0) | (F.trim(text) != "")).drop("removed_sentences")
    n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
    return left.withColumn(names["n_chars"], n_chars).toDF(*names)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source reaches its share of the words."""
    copies = mixing.mix_to_weights(docs).groupBy("doc_id").agg(F.max("copies").cast("int"))
    copies = written(copies.toDF("_mixed_id", "_copies"), "document_copies")
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_mixed_id"]))
                .select(*[docs[name] for name in docs.columns], F.explode(F.array_repeat(F.lit(1), F.col("_copies"))).alias("_copy"))
                .drop("_copy"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, and the bytes of the text each one stands for."""
    return pieces.encode_documents(docs, jobs.piece_model(spark)).select("doc_id", "ids", "spans")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table of a folder through all stages."""
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
