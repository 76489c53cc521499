"""Prepare a corpus of documents for training, stage by stage.

Documents without a recognisable language go, one document of each group of near
copies stays, documents that contain benchmark items go, personal data is
replaced by its kind, and the texts become token ids. Each stage is written as Parquet
and read again, so a later stage that fails repeats nothing before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm import benchmark_overlap, language, near_copies, personal_data, pieces, reports
from edgeloom.session import materialize, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and those without a letter.

    With no labelled document to learn from, all documents stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    return language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once.

    Documents without an id can't be grouped and all stay.
    """
    groups = near_copies.group_copies(docs.select("doc_id", "text"))
    leaders = materialize(groups.where("doc_id = `group`").select("doc_id").distinct(), "kept-ids")
    one = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    kept = docs.join(leaders, "doc_id", "left_semi").withColumn("_row", F.row_number().over(one)).where("_row = 1")
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark, exactly or edited.

    Items of one or two words are left out: clean documents hold such words by chance.
    """
    found = benchmark_overlap.find_overlaps(docs, read_table(spark, sf_dir, "benchmark"), least_words=3)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as ``<email>``; ``n_chars`` follows the new text."""
    hidden = personal_data.redact(docs, personal_data.fit(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit), their number, and the text they decode to."""
    return pieces.tokenize(docs, reports.tokenizer()).select(
        "doc_id", F.col("decoded").alias("text"), "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    )


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_copy),
    ("benchmark", drop_benchmark_items),
    ("personal data", hide_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
