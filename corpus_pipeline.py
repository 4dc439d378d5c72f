"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns, including extra columns of any name, so a run can be stopped, inspected and resumed
between any two stages. No stage truncates long texts, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tickfold.llm.jaccard import jaccard_components
from tickfold.llm.kneser_ney import train_kneser_ney
from tickfold.llm.mixing import estimate_token_count, mix_sources
from tickfold.llm.packing import assemble_sequences, pack_documents, training_position
from tickfold.llm.quality import classify_quality, filter_trusted_documents
from tickfold.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    TRAINING_MIXTURE,
    TRAINING_TOKENIZER,
    read_table,
)
from tickfold.llm.repeated_passages import remove_repeated_passages
from tickfold.llm.staging import StagingArea
from tickfold.llm.tokenizer import tokenizer_file
from tickfold.session import build_session
from tickfold.sources.files import FileSystem, scratch_scope

_STAGE_INPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Executors retain the memory allocated for their largest block, and later stages allocate on top of
# it. To limit peak memory, the first stage uses blocks no larger than the other stages' at the cost
# of shuffling more n-grams, and the last uses a smaller cache at the cost of re-encoding more words.
_QUALITY_BLOCK_BYTES = 8 << 20
_CACHE_BYTES = 16 << 20


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with unusually high perplexity or repetition for their language.

    Null and empty texts are dropped. A null language is treated as a separate group, and duplicate
    rows are either all kept or all dropped.
    """
    aliased_df = _alias_extra_columns(docs)
    model = train_kneser_ney(
        filter_trusted_documents(aliased_df, read_table(spark, sf_dir, "labels"))
    )
    classified_df = classify_quality(
        aliased_df, model, block_bytes=_QUALITY_BLOCK_BYTES
    )
    return _restore_extra_columns(classified_df.where("keep"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each cluster.

    Duplicate rows are reduced to one, and null ids sort last. Texts with no words, including null
    and empty texts, are never treated as duplicates and are all kept.
    """
    clustered_df = jaccard_components(
        _alias_extra_columns(docs), shingle_words=5, threshold=0.8
    )
    return _restore_extra_columns(clustered_df.where("is_first"), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the document with the lowest id.

    Documents left empty are dropped, as are duplicates of rows with at least 50 words. Shorter,
    null and empty texts pass through unchanged.
    """
    deduped_df = remove_repeated_passages(_alias_extra_columns(docs), min_words=50)
    is_unchanged = col("removed_words") == 0
    if "n_chars" in deduped_df.columns:
        n_chars = length("text").cast(deduped_df.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(n_chars)
        )
    return _restore_extra_columns(
        deduped_df.where(is_unchanged | col("text").rlike(r"\S")), docs
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice yields two rows.

    Null and empty texts are dropped. A null source is treated as a separate group, and duplicate
    rows count as separate documents.
    """
    return _restore_extra_columns(
        mix_sources(
            _alias_extra_columns(docs), TRAINING_MIXTURE, estimate_token_count()
        ),
        docs,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, returning one row per chunk.

    Each row holds the chunk's token ids, its position in a sequence and that sequence's training
    position. Upsampled copies of a chunk go to different sequences. A null or empty text yields
    only the end token, long texts are split into chunks, and ties in length are broken by id.
    """
    tokenizer_path = tokenizer_file(TRAINING_TOKENIZER)
    max_copies = ceil(TRAINING_MIXTURE.most_epochs)
    chunks_df = pack_documents(
        docs, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_TOKENS, max_copies, _CACHE_BYTES
    )
    return chunks_df.select("*", training_position())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging results as Parquet in shared storage.

    Only the final output is retained. Each stage's scratch data is deleted as soon as it finishes.
    """
    docs = read_table(spark, sf_dir)
    output_staging = StagingArea(spark, "packed")
    with StagingArea(spark, "stages") as intermediate_staging:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            destination = (
                output_staging if stage_number == len(STAGES) else intermediate_staging
            )
            with scratch_scope(spark):
                docs = destination.store(stage(spark, docs, sf_dir)).frame
    return docs


def write_sequences(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Run the pipeline, write the sequences in training order and clean up scratch data.

    Raises ``FileExistsError`` before doing any work if ``output_path`` already exists.
    """
    if FileSystem(spark, output_path).exists(output_path):
        raise FileExistsError(output_path)
    with scratch_scope(spark):
        sequences_df = assemble_sequences(run(spark, data_dir)).select(
            "*", training_position()
        )
        sequences_df.orderBy("training_position").write.parquet(output_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line with ``python`` or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    write_sequences(build_session(), args.data_dir, args.output)


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Give extra columns placeholder names so operator output columns cannot overwrite them."""
    column_names = [name.lower() for name in docs.columns]
    return docs.toDF(
        *[
            name if name in _STAGE_INPUT_COLUMNS else f"extra_{i}"
            for i, name in enumerate(column_names)
        ]
    )


def _restore_extra_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_alias_extra_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    main()
