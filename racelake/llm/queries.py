"""The text operators applied to whole stored tables, as f(spark, base)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.exact import find_copies
from racelake.llm.katz import score_texts
from racelake.llm.licenses import scan_licenses
from racelake.llm.mixing import mix_amounts, weights_by_position
from racelake.llm.mtree import nearest
from racelake.llm.packing import pack_documents
from racelake.llm.passages import remove_repeated_passages
from racelake.llm.pieces import decode_pieces, encode_pieces
from racelake.llm.quality import score_documents
from racelake.llm.simhash import find_near_copies
from racelake.sources.landed import read_table


def mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that each document gives to a mix of all sources, 1.5 times the corpus in size."""
    docs = read_table(spark, base, "documents")
    return mix_amounts(docs, weights_by_position(docs))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The document that stays for each document, among those with equal texts."""
    return find_copies(read_table(spark, base, "documents")).drop("text_key")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of each document."""
    return find_near_copies(read_table(spark, base, "documents")).drop("root", "print", "text_key")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_documents(read_table(spark, base, "documents"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License notices in each document."""
    return scan_licenses(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_table(spark, base, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score of each document, learned from the labelled ones."""
    return score_documents(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages that stand in several places."""
    return remove_repeated_passages(read_table(spark, base, "documents")).drop("kept_text")


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """The SentencePiece tokens of each document and the text they decode to, as digests."""
    encoded = encode_pieces(read_table(spark, base, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(decode_pieces("ids"), 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """The log10 chance of each document under a model of up to three words in a row, learned from six sevenths of them."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(read_table(spark, base, "documents"), F.coalesce(part == 2, F.lit(False)), order=3)
