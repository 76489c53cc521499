"""The text operations applied to stored tables, as one result per document, page or query.

Every function takes a session and a folder holding ``<name>.parquet`` tables and
covers the whole table. Long results (texts, token ids, spans) are reported by
digest; the operations themselves return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm import (
    benchmark_overlap,
    chat_format,
    hard_negatives,
    language,
    near_copies,
    nearest,
    page_text,
    personal_data,
    pieces,
    sharding,
    toxicity,
    warc,
    whitening,
)
from edgeloom.session import read_table

SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes in which equal texts stay together."""
    shards = sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["s"], x["e"])))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_spans(docs, personal_data.fit(spark))
    count = lambda kind: F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all pages, after writing them to archives and reading those back."""
    pages = read_table(spark, tables_dir, "pages")
    records = warc.read_archives(warc.write_archives(pages, warc.archive_folder(spark)))
    return records.select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def tokenizer(folder: str | None = None) -> bytes:
    """The bytes of the SentencePiece model in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return pieces.tokenize(docs, tokenizer()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", nearest.quantised(F.col("embedding")).alias("vector")
    )
    return nearest.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", _crc_share(4, 2))
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; labels of a third of the documents are held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", _crc_share(3, 1).alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").where(~_crc_share(3, 1))
    model = toxicity.fit(docs, labels)
    rated = toxicity.rate(docs, model).drop("text")
    return rated.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def _crc_share(parts: int, part: int) -> Column:
    """Whether a document falls into the given part by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, named by its smallest id."""
    return near_copies.group_copies(read_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how closely it matches."""
    documents, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return benchmark_overlap.find_overlaps(documents, items)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's whitened coordinates along up to 16 components, one row each."""
    offset = lambda v: F.transform(v, lambda x: x + 1_000_000)
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", offset(nearest.quantised(F.col("embedding"), 64)).alias("vector")
    )
    model = whitening.fit(vectors)
    explained = F.array(*[F.lit(e) for e in model.explained]).cast("array<double>")
    white = whitening.whiten(vectors, model).withColumn("deviation", model.deviation(F.col("vector")))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and trainable replies, read back from its training examples."""
    examples = chat_format.reply_examples(conversations)
    masked = chat_format.trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    read = examples.withColumn("said", F.struct("example", masked.alias("text"))).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.sort_array(F.collect_list("said")).alias("said"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    turns = read.withColumn("turns", chat_format.read_turns(F.col("longest")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    said = F.array_join(F.transform("said", lambda x: x["text"]), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(said).cast("long").alias("loss_chars"),
        F.sha2(said, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Up to five hard negatives for each of up to five positives of every hundredth vector (vec_id, label, embedding)."""
    whole = vectors.select("vec_id", "label", nearest.quantised(F.col("embedding")).alias("vector"))
    return hard_negatives.mine(whole, F.col("vec_id") % 100 == 0)
