"""Task-local alignment of two tokenizers into groups of tokens that cover the same bytes.

An *alignment* lists a text's tokens group by group, with tokenizer A's before tokenizer B's in each
group. A token is stored as a *code*: twice its id, plus 1 for B. A group therefore ends wherever an
A token follows a B token. A *link* pairs an A token with a B token from the same group.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickfold.llm import arrays
from tickfold.llm.tokenizer import (
    TOKEN_ID,
    SentencePieceModel,
    TokenizersModel,
    encoder,
)

# An id pair is packed as ``a_id << ID_BITS | b_id``. A text's index within its block fits in the
# remaining high bits.
ID_BITS = 20

_UNALIGNED_CODE = np.iinfo(TOKEN_ID).max
_BATCH_TOKENS = 1 << 19


def compute_alignments(texts: arrays.Strings, a_path: str, b_path: str) -> pa.Array:
    """Return each space-prefixed text's alignment, empty unless both tokenizers round-trip it."""
    codes, offsets = encoder(a_path, b_path, model=_AlignmentModel).ids(texts)
    is_aligned = arrays.byte_lengths(texts) > 0
    is_aligned[
        np.searchsorted(offsets, np.flatnonzero(codes == _UNALIGNED_CODE), "right") - 1
    ] = False
    return pc.if_else(is_aligned, arrays.pack_values(codes, offsets), b"")


class _AlignmentModel:
    """Encodes segments as alignments. Segment boundaries are token boundaries in both tokenizers."""

    before = b" "

    def __init__(self, a_path: str, b_path: str):
        self._models = a, b = TokenizersModel(a_path, plain=True), SentencePieceModel(
            b_path
        )
        self._spellings = a.spellings(), b.spellings()
        if max(map(len, self._spellings)) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have {1 << ID_BITS} ids at most")
        self.marks = bytes(delimiter for delimiter in a.marks if delimiter in b.marks)

    def encode(self, segments: pa.Array) -> pa.Array:
        encodings = []
        is_lossless = np.ones(len(segments), bool)
        for model, vocab_bytes in zip(self._models, self._spellings):
            ids, offsets = arrays.unpack_values(model.encode(segments), dtype=TOKEN_ID)
            data, byte_offsets = arrays.unpack_values(vocab_bytes.take(ids))
            is_equal = pc.equal(
                arrays.pack_values(data, byte_offsets[offsets]),
                segments.view(pa.binary()),
            )
            is_lossless &= is_equal.to_numpy(zero_copy_only=False)
            encodings.append((ids, np.diff(byte_offsets), np.diff(offsets)))

        codes, token_ends = [], []
        for side, (ids, sizes, counts) in enumerate(encodings):
            token_mask = np.repeat(is_lossless, counts)
            codes.append(ids[token_mask] << 1 | side)
            token_ends.append(np.cumsum(sizes[token_mask]))
        group_ends = np.intersect1d(*token_ends, assume_unique=True)
        order = np.argsort(
            np.searchsorted(group_ends, np.concatenate(token_ends)), kind="stable"
        )
        offsets = arrays.sizes_to_offsets(
            sum(counts for *_, counts in encodings) * is_lossless
        )
        alignments = arrays.pack_values(np.concatenate(codes)[order], offsets)
        return pc.if_else(
            is_lossless, alignments, np.array(_UNALIGNED_CODE, TOKEN_ID).tobytes()
        )


class TokenLinks(NamedTuple):
    """Each group's distinct id pairs as a flat array, with link counts and per-group offsets."""

    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray


class AlignmentGroups:
    """Dictionary-encoded alignment groups. Each distinct group (*kind*) is processed only once."""

    def __init__(self, alignments: arrays.Strings):
        codes, text_offsets = arrays.unpack_values(alignments, dtype=TOKEN_ID)
        is_b = np.concatenate([[True], codes.view(np.uint8)[::4] & 1 > 0, [False]])
        group_offsets = np.flatnonzero(is_b[:-1] & ~is_b[1:])
        dict_array = arrays.pack_values(codes, group_offsets).dictionary_encode()
        self._tokens = np.diff(text_offsets)
        self._firsts = np.searchsorted(group_offsets, text_offsets)
        self._kinds = dict_array.indices.to_numpy()
        self._codes, self._bounds = arrays.unpack_values(
            dict_array.dictionary, dtype=TOKEN_ID
        )

    @cached_property
    def links(self) -> TokenLinks:
        """Links per distinct group. Repeated ids multiply a pair's count rather than adding rows."""
        codes = self._codes.astype(np.int64)
        keys = np.sort(
            (arrays.owners(self._bounds) << 1 | codes & 1) << ID_BITS | codes >> 1
        )
        run_offsets = arrays.find_run_offsets(keys)
        (side_keys, ids), counts = np.divmod(
            keys[run_offsets[:-1]], 1 << ID_BITS
        ), np.diff(run_offsets)
        side_offsets = arrays.find_run_offsets(side_keys)
        n_a, n_b = np.diff(side_offsets).reshape(-1, 2).T
        pair_offsets = arrays.sizes_to_offsets(n_a * n_b)
        group_ids = arrays.owners(pair_offsets)
        a, b = np.divmod(
            np.arange(len(group_ids)) - pair_offsets[group_ids], n_b[group_ids]
        )
        a = a + side_offsets[2 * group_ids]
        b = b + side_offsets[2 * group_ids + 1]
        return TokenLinks(
            ids[a] << ID_BITS | ids[b], counts[a] * counts[b], pair_offsets
        )

    def pair_counts(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct pairs and the total weight of the texts containing each pair."""
        pairs, pair_ids = np.unique(self.links.pairs, return_inverse=True)
        pairs_by_group = arrays.pack_values(pair_ids, self.links.bounds)
        totals = np.zeros(len(pairs))
        for batch in arrays.split_by_weight(self._tokens, _BATCH_TOKENS):
            text_offsets = self._firsts[batch.start : batch.stop + 1]
            group_ids = self._kinds[text_offsets[0] : text_offsets[-1]]
            batch_pair_ids, pair_offsets = arrays.unpack_values(
                pairs_by_group.take(group_ids), dtype=pair_ids.dtype
            )
            keys = np.sort(
                arrays.owners(pair_offsets[text_offsets - text_offsets[0]]) << 32
                | batch_pair_ids
            )
            keys = keys[arrays.find_run_offsets(keys)[:-1]]
            totals += np.bincount(
                keys & 0xFFFFFFFF, weights[batch][keys >> 32], len(pairs)
            )
        return pairs, totals.astype(np.int64)

    def sizes(self) -> list[np.ndarray]:
        """Return the number of A tokens, B tokens and groups in each text."""
        n_b = self._by_text(_segment_sums(self._codes & 1, self._bounds))
        return [self._tokens - n_b, n_b, np.diff(self._firsts)]

    def link_sums(self, values: np.ndarray | int) -> np.ndarray:
        """Sum ``values`` (a scalar, or one per entry of ``links.pairs``) over each text's links."""
        return self._by_text(
            _segment_sums(self.links.times * values, self.links.bounds)
        )

    def written(self) -> pa.Array:
        """Format each text's groups as decimal ids, such as ``1,2|7;3|8,9``."""
        ids = pa.array(self._codes >> 1).cast(pa.string())
        sides = _join_segments(ids, arrays.find_run_offsets(self._codes & 1), ",")
        groups = _join_segments(sides, np.arange(0, len(sides) + 1, 2), "|")
        return _join_segments(groups.take(self._kinds), self._firsts, ";")

    def _by_text(self, group_values: np.ndarray) -> np.ndarray:
        return _segment_sums(group_values[self._kinds], self._firsts)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(arrays.sizes_to_offsets(values)[offsets])


def _join_segments(strings: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), strings), separator
    )
