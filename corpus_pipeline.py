"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the same columns; the last one
returns piece ids. :func:`run` writes each stage's result as Parquet and reads it for the next one, so a
stage that fails can be repeated on its own and no plan spans two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.jobs import read_table
from feedlake.llm.corpus_jobs import tokenizer_file
from feedlake.llm.decontamination import benchmark_passages
from feedlake.llm.jaccard_join import id_marks, similar_groups, stored, with_marks
from feedlake.llm.line_templates import drop_repeated_lines
from feedlake.llm.piece_coding import encode_pieces
from feedlake.llm.quality_rules import judge_quality
from feedlake.storage import work_dir

def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that rows share only when both id and text are equal, whether or not ids repeat or are
    null, and the key's name, which no other column has."""
    key = "_row"
    while key in map(str.lower, docs.columns):
        key += "_"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the word rules or whose perplexity is unusual for their language.

    Null and empty texts fail; texts of any length are judged whole; other columns stay as they are.
    """
    docs, key = _keyed(docs)
    kept = judge_quality(docs, id_col=key).where("kept").select(key)
    return docs.join(kept, key, "left_semi").drop(key)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts lines whose templates recur across documents; every document stays, null texts too."""
    cut = drop_repeated_lines(docs).drop("n_lines", "n_dropped")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one of equal rows.

    Null and empty texts resemble nothing, so each document without text stays. Texts move only where a key is
    dropped or repeated.
    """
    docs, key = _keyed(docs)
    groups = similar_groups(docs, id_col=key)
    others = stored(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(), "near-copies")
    repeated = stored(docs.groupBy(key).count().where("count > 1").select(key), "repeated-rows")
    marks = id_marks(others.union(repeated).toDF("id"))
    left = with_marks(docs, marks, key).join(others, key, "left_anti")
    single = left.join(repeated, key, "left_anti").unionByName(left.join(repeated, key, "left_semi").dropDuplicates([key]))
    return with_marks(docs, marks, key, marked=False).unionByName(single).drop(key)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark item, wherever it stands in a text of any length.

    Documents with a null or empty text stay.
    """
    docs, key = _keyed(docs)
    leaks = benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), id_col=key).select(key)
    return docs.join(leaks, key, "left_anti").drop(key)


def piece_encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the remaining texts as SentencePiece ids."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to ``documents`` in turn."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
