"""Queries that apply each corpus operator to a full table in a corpus directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``. Each query
returns one row per document or page, with large values replaced by digests. Null text is treated as
empty; see each operator for how it handles other edge cases.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm import bpe, mixing
from dimlake.llm.columns import only, null_to_empty
from dimlake.llm.exact_duplicates import find_exact_duplicates
from dimlake.llm.hilbert import assign_hilbert_shards
from dimlake.llm.line_cleaning import clean_documents
from dimlake.llm.mentions import IDENTIFIER, KNOWN_KINDS
from dimlake.llm.minhash import MinHash
from dimlake.llm.near_duplicates import find_near_duplicates
from dimlake.llm.personal_data import find_personal_data, format_spans
from dimlake.llm.quality_classifier import fit_quality_model, score_quality
from dimlake.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from dimlake.llm.warc_reader import read_archives, resolve_revisits
from dimlake.llm.warc_writer import extract_page_id, write_archives
from dimlake.workspace import Scratch, materialize

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each payload's metadata."""
    payload_cols = ["payload_bytes", "payload_digest"]
    with Scratch(spark) as scratch:
        archive_dir = scratch.new_path()
        write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
        records = read_archives(spark, archive_dir, with_content=False)
        records = materialize(
            records.select("record_id", "record_type", "refers_to", *payload_cols)
        )
    return resolve_revisits(records, payload_cols).select(
        extract_page_id("record_id").alias("page_id"),
        *payload_cols,
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def curve_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to eight equal-count shards, clustered by language, source and size."""
    text_bytes = null_to_empty("text").cast("binary")
    metadata = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_hilbert_shards(
        materialize(metadata), ["lang", "source", "size"], n_shards=8
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def line_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word statistics, lines removed by cleaning, and filter result."""
    cleaned = clean_documents(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return cleaned.select(
        *leading_cols, *cleaned.drop(*leading_cols, "text", "clean_text").columns
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a quality model with a fixed quarter of the ids held out, then score every document.

    Rows with a null id are scored but excluded from training, and their ``held_out`` is null.
    """
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    train_labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    model = fit_quality_model(
        docs, train_labels.select("doc_id", F.col("quality").alias("label"))
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest for the known kinds."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    known_spans = F.filter("spans", lambda span: span["kind"] != IDENTIFIER.name)
    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in KNOWN_KINDS),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(IDENTIFIER.name).alias("n_discovered"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    docs = mixing.with_size_and_quality(read_table(spark, corpus_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = sample_default_mix(
        materialize(docs.select("doc_id", "source", "size", "quality"))
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by site rules, falling back to term matching."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).drop("url")


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group: texts sharing 80% of their word bigrams."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return find_near_duplicates(docs, MinHash(shingle_words=2)).drop("text")


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir, keep_ids=False
    )


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return find_exact_duplicates(docs, keep_text=False)


def sample_default_mix(docs: DataFrame) -> DataFrame:
    """Sample sized, quality-scored documents to ``SOURCE_WEIGHTS``, up to three epochs per source."""
    sources = mixing.with_cycled_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
    )
    return mixing.sample_to_targets(
        docs, mixing.with_targets(sources, share=1.0, max_epochs=3.0)
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Encode and decode documents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    tokenizer = bpe.ByteBpe.from_file(resolved_dir / TOKENIZER_FILE)
    encoded = bpe.encode(
        only(docs, "doc_id", "text"), tokenizer, keep_text=False
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(encoded, tokenizer, keep_ids)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
