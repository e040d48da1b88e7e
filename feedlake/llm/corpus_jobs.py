"""Ready-to-run corpus jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels`` (``doc_id, quality,
toxic``) and ``benchmark`` (``item_id, text``). Vocabulary files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless a job is given another one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.jobs import read_table
from feedlake.llm.collocations import collocations
from feedlake.llm.decontamination import benchmark_passages
from feedlake.llm.jaccard_join import similar_groups
from feedlake.llm.language_id import identify_languages
from feedlake.llm.line_templates import drop_repeated_lines
from feedlake.llm.personal_data import find_personal_data
from feedlake.llm.piece_coding import encode_pieces
from feedlake.llm.quality_rules import judge_quality
from feedlake.llm.repeated_passages import remove_repeated_passages
from feedlake.llm.secret_ledger import scan_secrets
from feedlake.llm.token_files import read_token_files, token_digests, write_token_files
from feedlake.llm.toxicity import score_toxicity
from feedlake.storage import work_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """A third of the documents, chosen by id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)


def piece_ids(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every text as SentencePiece ids, with a check that they decode to it."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", folder))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every text."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, and where."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_file_digests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes every text as token ids to ORC files, reads them back and gives a checksum of each document."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json", folder))
    return token_digests(read_token_files(spark, path))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose templates recur across documents."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learned from two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, docs.where(~_held_out()))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def toxic_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """How toxic every text is, learned from the labels of two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out()).select("doc_id", "toxic")
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without strings of 100 bytes that occur earlier."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"), length=100, keep_text=False)
    return found.drop("kept")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, perplexity and verdict of every text."""
    found = judge_quality(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest collocations over all texts."""
    return collocations(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and keys in every text, scanned once per distinct content."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"), work_dir(spark, "secret-ledger"))
    kinds = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.filter("secrets", lambda s: s["kind"].isin(*kinds)))
    return found.select("doc_id", *map(number, kinds), F.sha2(base, 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
