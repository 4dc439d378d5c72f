"""Select one row per duplicate group so that heavily duplicated texts do not bias statistics.

Exact duplicates are found by digest, and near-duplicates by a MinHash sketch: the minimum shingle
hash in each of 64 bins (one permutation hashing; Li, Owen and Zhang, 2012). Shingles are treated as
a multiset, so a text that repeats a few words still matches its edited versions. Texts that share
an LSH band are compared only with the one that has the smallest digest, so the work is linear in
the size of the group.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    explode,
    lit,
    when,
    xxhash64,
    zip_with,
)

from tickfold.llm import arrays
from tickfold.llm.blocks import Block, Blocks
from tickfold.llm.staging import StagingArea, null_safe_join_key
from tickfold.llm.words import hash_ngrams, split_words
from tickfold.operators.joins import salted_join

_SHINGLE_WORDS = 3
_NUM_BINS = 64
_BINS_PER_BAND = 4
_EMPTY_BIN = np.iinfo(np.int32).max
_CHUNK_BYTES = 1 << 19

_SKETCH_SCHEMA = "row bigint, label string, digest bigint, sketch array<int>"


def select_representatives(blocks: Blocks, label: str | None = None) -> DataFrame:
    """Return the ``row`` of each unique text and one ``row`` per duplicate group.

    Near-duplicates have an estimated Jaccard similarity of at least 0.5 on ASCII-lowercased
    three-word shingles. Rows that differ in the ``label`` column are never duplicates. The text
    chosen to represent a group is independent of ids and row order.
    """
    sketches_df = blocks.map(partial(_sketch_block, label=label), _SKETCH_SCHEMA)
    sketches_df = sketches_df.withColumn("label", null_safe_join_key("label"))
    spark = sketches_df.sparkSession
    with StagingArea(spark, "sketches") as staging:
        sketches_df = staging.store(
            sketches_df.withColumn("digest", xxhash64("label", "digest"))
        ).frame
        distinct_df = sketches_df.groupBy("digest").agg(F.min("row").alias("row"))
        deduplicated_df = distinct_df.join(
            _find_near_duplicates(sketches_df, staging).hint("merge"),
            "digest",
            "left_anti",
        )
        return (
            StagingArea(spark, "representatives")
            .store(deduplicated_df.select("row"))
            .frame
        )


def _find_near_duplicates(sketches_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Return the digests of texts similar to an *anchor*, the smallest digest in an LSH bucket."""

    def hash_band(start: int) -> Column:
        bins = F.slice("sketch", start + 1, _BINS_PER_BAND)
        return when(array_min(bins) != _EMPTY_BIN, xxhash64("label", lit(start), bins))

    def score_bin(left: Column, right: Column) -> Column:
        return when(left != right, -1).when(left != _EMPTY_BIN, 1).otherwise(0)

    band_keys = explode(
        array(*map(hash_band, range(0, _NUM_BINS, _BINS_PER_BAND)))
    ).alias("band")
    bands_df = sketches_df.select("digest", band_keys).dropna()
    buckets_df = bands_df.groupBy("band").agg(
        F.min("digest").alias("anchor"), F.max("digest").alias("last")
    )
    anchors = staging.store(buckets_df.where("anchor < last").drop("last"))
    candidates_df = (
        anchors.look_up(bands_df, ["band"])
        .where("anchor < digest")
        .select("digest", "anchor")
    )
    candidates_df = staging.store(candidates_df.distinct()).frame

    candidate_digests = staging.store(
        candidates_df.selectExpr("explode(array(digest, anchor)) AS digest").distinct()
    )
    candidate_sketches_df = candidate_digests.look_up(
        sketches_df.select("digest", "sketch"), ["digest"], "left_semi"
    )
    candidate_sketches_df = staging.store(
        candidate_sketches_df.dropDuplicates(["digest"])
    ).frame
    joined_df = candidates_df.join(candidate_sketches_df.hint("merge"), "digest")
    joined_df = salted_join(
        joined_df,
        candidate_sketches_df.toDF("anchor", "other"),
        ["anchor"],
        never_broadcast=True,
    )
    match_score = aggregate(
        zip_with("sketch", "other", score_bin), lit(0), lambda acc, x: acc + x
    )
    return joined_df.where(match_score >= 0).select("digest")


def _sketch_block(block: Block, label: str | None) -> list:
    digests, sketches = [], []
    for chunk in arrays.split_by_bytes(block.texts, _CHUNK_BYTES):
        data, offsets = arrays.unpack_values(block.texts[chunk])
        digests += [
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        sketches.append(_compute_sketches(block.texts[chunk]))
    labels = block.table[label] if label else pa.nulls(len(digests), pa.string())
    digests = np.array(digests, np.uint64).view(np.int64)
    return [block.rows, labels, digests, pa.chunked_array(sketches)]


def _compute_sketches(texts: arrays.Strings) -> pa.ListArray:
    """Compute the MinHash sketch of each text in a chunk.

    A text that has words, but too few for a full shingle, is padded to one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    offsets = arrays.sizes_to_offsets(word_counts + _SHINGLE_WORDS)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(offsets[:-1], word_counts)] = words.hashes
    shingle_counts = np.maximum(word_counts - _SHINGLE_WORDS + 1, word_counts > 0)
    shingles = hash_ngrams(padded_hashes, _SHINGLE_WORDS)[
        arrays.concat_ranges(offsets[:-1], shingle_counts)
    ]

    # Text indices within a chunk fit in 16 bits, so one sort groups each text's repeated shingles.
    text_indices = arrays.owners(arrays.sizes_to_offsets(shingle_counts)).view(
        np.uint64
    )
    keys = np.sort(text_indices << 48 | shingles >> 16)
    run_lengths = np.diff(arrays.find_run_offsets(keys))
    occurrence_indices = arrays.concat_ranges(
        np.zeros_like(run_lengths), run_lengths
    ).view(np.uint64)
    hashes = arrays.splitmix64(
        (keys << 16) + occurrence_indices * arrays.GOLDEN_MULTIPLIER
    )

    min_hashes = np.full(len(texts) * _NUM_BINS, _EMPTY_BIN, np.int32)
    bins = (text_indices * _NUM_BINS + hashes % _NUM_BINS).view(np.int64)
    np.minimum.at(min_hashes, bins, (hashes >> 32).astype(np.int32))
    return pa.ListArray.from_arrays(
        np.arange(0, len(min_hashes) + 1, _NUM_BINS, np.int32), min_hashes
    )
