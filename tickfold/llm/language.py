"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of all its n-grams. The filters share their hash functions and
are interleaved, one bit per filter in every slot, so one probe returns a bitmask of all languages
that contain an n-gram. The prediction is the language that covers most of a text's n-grams.

In a large corpus, a few wrong labels add every language's n-grams to all the others. So each also
has a filter of its *characteristic* n-grams: those that no other language uses far more often.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    sequence,
)

from tickfold.llm.arrays import (
    Strings,
    iter_byte_ngrams,
    splitmix64,
    owners,
    unpack_values,
)
from tickfold.llm.staging import StagingArea, ship_package
from tickfold.sources.frames import create_local_dataframe

UNDETERMINED = "und"

# Language n has filter 2n for all its n-grams, and filter 2n + 1 for the characteristic ones.
_FILTERS_PER_LANGUAGE = 2
_FREQUENCY_RATIO_THRESHOLD = 8

_MAX_FILTER_BYTES = 256 << 20
_MIN_SLOTS = 1 << 21
_SLOTS_PER_NGRAM = 16
_PAGE_SLOTS = 1 << 14
_COUNTING_STRIDE = 1 << 21
_PROBING_STRIDE = 1 << 15
_MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """A trained model. Filter ``n`` uses bit ``n % 8`` of every slot in row ``n // 8``."""

    languages: list[str]
    masks: np.ndarray
    gram_bytes: int
    false_positive_rates: np.ndarray

    def coverage(self, texts: Strings) -> np.ndarray:
        """Return the fraction of each text's n-grams found in each language's full filter."""
        return self._shares(texts)[:, ::_FILTERS_PER_LANGUAGE]

    def scores(self, texts: Strings) -> np.ndarray:
        """Return each text's mean hit rate across the two filters of each language."""
        shape = len(texts), len(self.languages), _FILTERS_PER_LANGUAGE
        return self._shares(texts).reshape(shape).mean(axis=2)

    def _shares(self, texts: Strings) -> np.ndarray:
        data, offsets = _lowercase_and_pad(texts, self.gram_bytes)
        hits = np.zeros((len(texts), len(self.masks), 8))
        for ngrams, text_slice, ngram_offsets in iter_byte_ngrams(
            data, offsets, self.gram_bytes, _PROBING_STRIDE
        ):
            first_slot, second_slot = _slots(ngrams, self.masks.shape[1])
            bin_offsets = owners(ngram_offsets) * 256
            is_valid = _is_within_text(ngrams, self.gram_bytes)
            for row, slots in enumerate(self.masks):
                hit_masks = (slots[first_slot] & slots[second_slot]) * is_valid
                mask_counts = np.bincount(
                    bin_offsets + hit_masks, minlength=256 * (len(ngram_offsets) - 1)
                )
                hits[text_slice, row] += mask_counts.reshape(-1, 256) @ _MASK_BITS
        hits = hits.reshape(len(texts), 8 * len(self.masks))[
            :, : len(self.false_positive_rates)
        ]
        hit_rates = hits / np.maximum(np.diff(offsets) - self.gram_bytes, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def train_language_filters(
    docs: DataFrame, gram_bytes: int = 4, slots: int | None = None
) -> LanguageFilters:
    """Train the filters on the full text of every document whose ``lang`` is not null.

    Every n-gram of a language is kept, however rare. The model takes ``slots`` bytes for every
    eight filters, and a model over 256 MB is rejected. By default, ``slots`` scales with the
    largest number of distinct n-grams in any language, up to that limit. Beyond it the filters
    only give more false positives, for which the scores are corrected.
    """
    if not 2 <= gram_bytes <= 7:
        raise ValueError("gram_bytes must lie between 2 and 7")
    spark = docs.sparkSession
    ship_package(spark)
    labelled = (
        docs.select(col("lang").cast("string"), "text").toDF("lang", "text").dropna()
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_grams, gram_bytes=gram_bytes),
        "lang string, gram bigint, count bigint",
    )
    with StagingArea(spark, "languages") as staging:
        counts = staging.store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        min_slots = slots or _MIN_SLOTS
        max_languages = _MAX_FILTER_BYTES // min_slots * 8 // _FILTERS_PER_LANGUAGE
        size_aggs = [F.sum("count").alias("total"), count("*").alias("grams")]
        totals = counts.frame.groupBy("lang").agg(*size_aggs)
        totals = totals.orderBy(desc("total"), "lang").take(max_languages + 1)
        if len(totals) > max_languages:
            raise ValueError(
                f"{min_slots} slots leave room for {max_languages} languages only"
            )

        languages = [row.lang for row in totals]
        n_filters = _FILTERS_PER_LANGUAGE * len(totals)
        n_rows = -(-n_filters // 8)
        target_slots = max(
            [min_slots, *(_SLOTS_PER_NGRAM * row.grams for row in totals)]
        )
        slots = slots or min(target_slots, _MAX_FILTER_BYTES // max(n_rows, 1))
        lang_lookup = [
            (_FILTERS_PER_LANGUAGE * n, row.lang, row.total)
            for n, row in enumerate(totals)
        ]
        lang_lookup = create_local_dataframe(
            spark, lang_lookup, "first bigint, lang string, total bigint"
        )
        masks = _build_filter_masks(
            _assign_filter_numbers(counts.frame.join(broadcast(lang_lookup), "lang")),
            n_rows,
            slots,
        )

    fill_ratios = [
        np.count_nonzero(masks[n // 8] & 1 << n % 8) / slots for n in range(n_filters)
    ]
    return LanguageFilters(languages, masks, gram_bytes, np.square(fill_ratios))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, scoring each full text independently and without a shuffle.

    The score is the mean fraction of the text's n-grams in the language's two filters, corrected
    for false positives. Ties go to the language with more training text. A text that is null or
    has no letters is ``und`` with score 0, as is every text if the model has no languages. Each
    input row produces one output row, including duplicates.
    """
    ship_package(docs.sparkSession)
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    @arrow_udf("struct<lang: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        model = broadcast_filters.value
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scores = np.pad(model.scores(texts), [(0, 0), (0, 1)])
        scores[~has_letter.to_numpy(zero_copy_only=False), :-1] = -1
        labels = pa.array([*model.languages, UNDETERMINED]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1)], ["lang", "score"]
        )

    prediction = predict_language("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _lowercase_and_pad(
    texts: Strings, gram_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad it with spaces and terminate it with a byte UTF-8 never uses."""
    return unpack_values(
        pc.utf8_lower(texts), b" ", b" " * max(1, gram_bytes - 2) + b"\xff"
    )


def _is_within_text(ngrams: np.ndarray, gram_bytes: int) -> np.ndarray:
    return (ngrams.view(np.uint8) == 0xFF).view(np.uint64) & (256**gram_bytes - 1) == 0


def _slots(ngrams: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two slot indices for each n-gram, derived from the two halves of one hash."""
    hashes = splitmix64(ngrams)
    return ((hashes >> 32) * slots >> 32).view(np.int64), (
        (hashes & 0xFFFFFFFF) * slots >> 32
    ).view(np.int64)


def _count_grams(
    batches: Iterator[pa.RecordBatch], gram_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            data, offsets = _lowercase_and_pad(
                batch["text"].filter(pc.equal(batch["lang"], lang)), gram_bytes
            )
            for ngrams, _, _ in iter_byte_ngrams(
                data, offsets, gram_bytes, _COUNTING_STRIDE
            ):
                distinct, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                columns = {
                    "lang": pa.repeat(lang, len(counts)),
                    "gram": distinct,
                    "count": counts,
                }
                yield pa.record_batch(columns).filter(
                    _is_within_text(distinct.to_numpy(), gram_bytes)
                )


def _assign_filter_numbers(counts: DataFrame) -> DataFrame:
    """Pair each n-gram with the ``number`` of every filter that it belongs in."""
    frequency = col("count") / col("total")
    # An n-gram has one row per language, which bounds the window partition size.
    is_characteristic = frequency * _FREQUENCY_RATIO_THRESHOLD >= F.max(frequency).over(
        Window.partitionBy("gram")
    )
    filter_ranges = counts.withColumn(
        "last", col("first") + is_characteristic.cast("int")
    )
    return filter_ranges.select(
        "gram", explode(sequence("first", "last")).alias("number")
    )


def _build_filter_masks(ngrams: DataFrame, n_rows: int, slots: int) -> np.ndarray:
    """Build the Bloom filter masks. Spark ORs the bits of each slot, and tasks pack the pages."""
    bits = ngrams.select("number", "gram").mapInArrow(
        partial(_compute_slot_bits, slots=slots), "place bigint, mask bigint"
    )
    merged = bits.groupBy("place").agg(bit_or("mask").alias("mask"))
    pages = merged.groupBy(expr(f"place DIV {_PAGE_SLOTS}").alias("page"))
    masks = np.zeros(n_rows * slots, np.uint8)
    for start, page_bytes in pages.applyInArrow(
        _pack_page, "start bigint, masks binary"
    ).collect():
        masks[start : start + len(page_bytes)] = np.frombuffer(page_bytes, np.uint8)
    return masks.reshape(n_rows, slots)


def _compute_slot_bits(
    batches: Iterator[pa.RecordBatch], slots: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        filter_numbers = batch["number"].to_numpy()
        for slot in _slots(batch["gram"].to_numpy().view(np.uint64), slots):
            yield pa.record_batch(
                {
                    "place": filter_numbers // 8 * slots + slot,
                    "mask": 1 << filter_numbers % 8,
                }
            )


def _pack_page(merged: pa.Table) -> pa.Table:
    """Pack a page's masks into bytes, from its first non-empty slot to its last."""
    indices = merged["place"].to_numpy()
    page = np.zeros(np.ptp(indices) + 1, np.uint8)
    page[indices - indices.min()] = merged["mask"].to_numpy()
    return pa.table({"start": [indices.min()], "masks": [page.tobytes()]})
