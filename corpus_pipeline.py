"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return their input columns, which include ``doc_id``, ``text`` and ``source``. Null texts
are treated as empty, long texts are not truncated, and empty input gives empty output. Extra
columns pass through unchanged, even if an operator outputs a column of the same name. If column
names are duplicated, the first occurrence is used and the others are treated as extra columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.exact_duplicates import find_exact_duplicates
from dimlake.llm.line_cleaning import clean_documents
from dimlake.llm.minhash import MinHash
from dimlake.llm.mixing import explode_copies, with_size_and_quality
from dimlake.llm.near_duplicates import find_near_duplicates
from dimlake.llm.queries import read_table, sample_default_mix, tokenize_documents
from dimlake.workspace import Scratch, materialize

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including empty ones, and clean the rest.

    ``n_chars`` is recomputed from the cleaned text. Duplicate rows are kept or dropped together.
    """

    def clean_and_filter(df: DataFrame) -> DataFrame:
        clean_text = F.col("clean_text")
        valid_df = clean_documents(df).filter("kept")
        return valid_df.withColumns(
            {"text": clean_text, "n_chars": F.length(clean_text).cast("long")}
        )

    return _apply_preserving_columns(docs, clean_and_filter)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Fully identical rows are also reduced to one."""
    return _apply_preserving_columns(
        docs, lambda df: find_exact_duplicates(df).filter("kept")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles).

    Texts without words are always kept. Duplicate rows are kept or dropped together.
    """
    minhash = MinHash(shingle_words=5, threshold=0.8)
    return _apply_preserving_columns(
        docs, lambda df: find_near_duplicates(df, minhash).filter("kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the default mix, returning zero to three copies of each.

    Copies keep their ``doc_id``. Null is a separate source. Duplicate rows are sampled together.
    """
    return _apply_preserving_columns(
        docs, lambda df: explode_copies(sample_default_mix(with_size_and_quality(df)))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ``ids`` per input row, including duplicates.

    The output also contains ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    doc_columns_by_index = {
        docs.columns.index(name): name
        for name in _DOCUMENT_COLUMNS
        if name in docs.columns
    }
    aliases = [
        doc_columns_by_index.get(index, f"_extra{index}")
        for index in range(len(docs.columns))
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
