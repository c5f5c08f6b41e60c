"""The training-data operators applied to whole tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.llm.byte_bpe import decode_ids, encode_texts
from clickwave.llm.divergence import source_divergence
from clickwave.llm.exact_dedup import duplicate_groups
from clickwave.llm.jaccard_join import similar_documents
from clickwave.llm.language_id import identify_languages, train_language_model
from clickwave.llm.language_model import score_documents
from clickwave.llm.neighbours import nearest_neighbours
from clickwave.llm.packing import pack_documents
from clickwave.llm.personal_data import KINDS, span_list, with_personal_data
from clickwave.llm.simhash import near_duplicates
from clickwave.llm.simple8b import read_token_files, write_token_files
from clickwave.llm.tokens import read_spec
from clickwave.llm.vector_codes import compress_vectors
from clickwave.session import new_run_dir
from clickwave.sources.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, with digests of both."""
    spec = read_spec("byte_bpe_50k.json", tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), spec)
    return decode_ids(encoded, spec).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents' token ids written as Simple-8b files in id order, then read back."""
    path = new_run_dir(spark, "token-files")
    spec = read_spec("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), path, spec)
    return read_token_files(spark, path)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Place and digest of all documents' pieces, packed into sequences of at most 2,048 tokens."""
    spec = read_spec("word_bpe_49k.json", tokenizer_dir)
    packed = pack_documents(read_table(spark, data_dir, "documents"), spec)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and places."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs)
    count = lambda kind: F.size(F.filter("__base", lambda s: s["kind"] == KINDS.index(kind)))
    return found.select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(F.col("__base")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("__base", "__learnt"))).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, "crc32(cast(doc_id as string)) % 5 = 1")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and each one's typical terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with its error and that of its label."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of documents that share four fifths of their word 5-grams."""
    return similar_documents(read_table(spark, data_dir, "documents"))
