"""Queries that run the corpus operators on a directory of tables with production settings."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, crc32, sha2, size, when
from pyspark.sql.types import LongType

from tickfold.llm.alignment import MEASURES, align_tokenizers
from tickfold.llm.bpe import decode_ids, encode_texts
from tickfold.llm.filter_audit import audit_filters
from tickfold.llm.jaccard import jaccard_components
from tickfold.llm.kneser_ney import train_kneser_ney
from tickfold.llm.language import identify_languages, train_language_filters
from tickfold.llm.mixing import MixtureConfig, mix_sources
from tickfold.llm.packing import pack_documents
from tickfold.llm.quality import classify_quality, filter_trusted_documents
from tickfold.llm.repeated_passages import remove_repeated_passages
from tickfold.llm.token_counts import count_tokens
from tickfold.llm.token_files import read_token_files, write_token_files
from tickfold.llm.tokenizer import TOKEN_ID, tokenizer_file
from tickfold.llm.top_k import top_inner_products
from tickfold.sources.files import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0
TRAINING_MIXTURE = MixtureConfig(budget=1, entropy=0.98, most_epochs=2, levelling=0.75)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding the context length ``limit``."""
    counts = count_tokens(
        read_table(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents and flag the documents to keep."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "lang")
    model = train_kneser_ney(
        filter_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
    return classify_quality(docs, model).drop("text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus the removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    components = jaccard_components(docs, shingle_words=3, threshold=0.9)
    return components.select("doc_id", "n_shingles", "component_id")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_filters(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_files(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write token files, then read them back to return each document's offset and checksum."""
    path = path or create_scratch_folder(spark, "tokens").path
    docs = read_table(spark, data_dir)
    write_token_files(docs, path, tokenizer_file(TRAINING_TOKENIZER), end_id=1)
    checksum = arrow_udf(_compute_checksums, LongType())("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, stride: int = 20
) -> DataFrame:
    """Find the top ``k`` inner-product neighbours of embeddings with ids divisible by ``stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.where(col("vec_id") % stride == 0), vectors, k, scale=64
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to near-uniform source weights and add their position in the mixture."""
    return mix_sources(read_table(spark, data_dir), TRAINING_MIXTURE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its checksum and position in a training sequence."""
    docs = read_table(spark, data_dir)
    tokenizer = tokenizer_file(TRAINING_TOKENIZER)
    pieces = pack_documents(docs, tokenizer, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-language removal counts for five common filters under every filter ordering."""
    return audit_filters(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    tokenizer = tokenizer_file(TRAINING_TOKENIZER)
    return decode_ids(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document alignment metrics for two tokenizers and a digest of the token groups."""
    tokenizers = map(tokenizer_file, (COUNTING_TOKENIZER, PIECE_TOKENIZER))
    alignment = align_tokenizers(read_table(spark, data_dir), *tokenizers)
    digest = when(col("groups") != "", sha2("groups", 256)).otherwise("")
    return alignment.per_document(*MEASURES, digest.alias("groups_sha256"))


def _compute_checksums(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().view(TOKEN_ID)
    offsets = lists.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)], pa.int64()
    )
