"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

Pairwise intersection sizes are the document-by-shingle incidence matrix times its transpose.
The product is computed in *tiles* of bounded size, and only where there are candidate pairs:

1. Prefix filtering. Shingles are counted across all documents. Two similar sets must share one of
   their rarest shingles, their *prefix*, whose length depends on set size. Most share none.
2. Identical sets are deduplicated into one *node*. Nodes that share prefix shingles with the same
   minimum node, their *anchor*, form a *family*. Each family is split into bands of rows, each
   multiplied with itself and the anchor. This resolves a near-duplicate cluster in linear time.
3. A prefix shingle is a hot key (``crowded``) if many nodes not yet linked to each other share it,
   as in templated texts. Hot columns are replaced with rare multi-shingle signatures, and the
   families are rebuilt. Similar sets are guaranteed to share a signature too.
4. The remaining candidates are multiplied band by band: nodes of different families that share a
   column, and *unresolved* nodes (``is_loose``), those of a large family not linked to its anchor.

A tile returns only a spanning forest of its links, so no step emits all pairs of a group.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickfold.llm import arrays, signatures
from tickfold.llm.blocks import Block, Blocks, make_table_factory
from tickfold.llm.shingles import (
    label_components,
    prefix_lengths,
    build_shingle_sets,
    build_jaccard_adjacency,
)
from tickfold.llm.staging import StagingArea
from tickfold.operators.components import connected_components
from tickfold.operators.joins import lookup_join, salted_join
from tickfold.operators.scratch import MaterializedResult
from tickfold.sources.frames import create_local_dataframe, union_by_name

_COUNT_REQUEST_SCHEMA = "block bigint, shard int, columns binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "block bigint, shard int, levels binary"
_SUMMARY_SCHEMA = (
    "row bigint, doc_id bigint, size bigint, digest binary, prefix array<bigint>"
)
_FOREST_SCHEMA = "node bigint, root bigint, links bigint"
_SIGNATURE_SCHEMA = (
    "node bigint, size bigint, parts bigint, ring binary, signature array<bigint>"
)
_NODE_COLUMN_SCHEMA = "node bigint, column bigint"
_NODE_FIELDS = ["node", "size", "copies"]

# Small bands reduce work within a family. Between sides, they would replicate each set more often.
_FAMILY_BAND_ROWS = 96
_SIDE_BAND_ROWS = 1024

_CROWDED_RIVALS = 64
# Signature groups with up to this many nodes are split in one task; larger ones are tiled.
_SPLIT_ROWS = 1024
_SHARD_ROWS = 1 << 16


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 8 << 20,
    band_shingles: int = 1 << 19,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``is_first`` to every document.

    Two documents are linked if their shingle sets, compared by 64-bit hashes, have a Jaccard
    similarity of at least ``threshold``. A connected component is identified by its minimum
    ``doc_id``, and ``is_first`` marks exactly one row in each, which has that id. Texts are split
    on ASCII whitespace with A to Z lowercased, and a text with too few words is a single shingle.

    ``count_links`` also adds ``n_links``, the exact number of other rows that a row is linked to.
    This disables pruning within families, so near-duplicate clusters are compared in full, in tiles.

    A null or wordless text has no shingles and no links. Repeated rows are linked like any other
    duplicates. A row with a null id is first only if all ids in its component are null, in which
    case the component id is null. Long texts are not truncated, and empty input returns no rows.

    Templated texts are separated by signatures. The cost stays quadratic only among texts that
    all fall just below the threshold, and for templated texts at thresholds below 0.7.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and not above 1"
        )
    spark = docs.sparkSession
    blocks = Blocks(docs, block_bytes)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with StagingArea(spark, "jaccard") as staging:
        join = _JaccardJoin(
            blocks, staging, shingle_words, exact_threshold, band_shingles
        )
        summaries = join.summaries(
            shards=max(1, -(-blocks.total_bytes() // block_bytes))
        )
        is_candidate = col("digest").isNotNull()
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
        nodes = summaries.where(is_candidate).groupBy("digest", "size")
        copies = count("*").alias("copies")
        prefix = first("prefix").alias("prefix")
        nodes = nodes.agg(F.min(sort_key).alias("senior"), copies, prefix)
        nodes = staging.store(nodes.withColumn("node", col("senior.row"))).frame

        components = join.components(nodes, join.links(nodes, settle=not count_links))
        representatives = staging.store(
            components.groupBy("component").agg(F.min("senior").alias("first"))
        )
        by_digest = representatives.look_up(components, ["component"]).select(
            "digest", "first", "n_links"
        )
        by_digest = staging.store(by_digest)
        singletons = summaries.where(~is_candidate).withColumn("first", sort_key)
        annotations = union_by_name(
            [singletons, by_digest.look_up(summaries.where(is_candidate), ["digest"])]
        ).select(
            "row",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
            (col("first.row") == col("row")).alias("is_first"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        annotations = annotations if count_links else annotations.drop("n_links")
        return blocks.annotated(StagingArea(spark, "groups").store(annotations).frame)


class _JaccardJoin:
    """The Spark steps of a single Jaccard self-join."""

    def __init__(
        self,
        blocks: Blocks,
        staging: StagingArea,
        words: int,
        threshold: Fraction,
        band_shingles: int,
    ):
        self._blocks, self._steps = blocks, staging
        self._words = words
        self._threshold = threshold
        self._band_shingles = band_shingles

    def summaries(self, shards: int) -> DataFrame:
        """Return each row's set size and, for candidates, its digest and shared prefix shingles.

        Each block sends each shard its distinct shingles and their counts, packed into one row, so
        even a shingle that occurs in every document is shuffled only once per block.
        """
        build_requests = partial(
            _build_count_requests, words=self._words, shards=shards
        )
        requests = self._blocks.map(build_requests, _COUNT_REQUEST_SCHEMA)
        responses = requests.groupBy("shard").applyInArrow(
            _build_count_responses, _COUNT_RESPONSE_SCHEMA
        )
        summarise = partial(
            _summarise_block, words=self._words, threshold=self._threshold
        )
        return self._steps.store(
            self._blocks.visit(responses, summarise, _SUMMARY_SCHEMA)
        ).frame

    def links(self, nodes: DataFrame, settle: bool) -> DataFrame:
        """Return ``node``-to-``root`` edges with the same connectivity as the full similarity graph.

        If ``settle`` is false, a node's ``links`` sum to the number of rows it is linked to.
        """
        entries = nodes.select(*_NODE_FIELDS, explode("prefix").alias("column"))
        family_links, entries = self._take_sides(entries, settle)
        forests = [family_links]
        if self._threshold >= signatures.MIN_THRESHOLD:
            columns = self._steps.store(
                _filter_candidate_columns(entries), {"crowded": count_if("crowded")}
            )
            if columns.tallies["crowded"]:
                family_links, entries = self._take_sides(
                    self._thinned(entries, columns), settle
                )
                forests.append(family_links)
        return union_by_name(
            forest.drop("tile") for forest in [*forests, *self._across(entries)]
        )

    def _take_sides(
        self, entries: DataFrame, settle: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the links within families, and the shared-column entries with their node's side."""
        store = self._steps.store
        node_range = [F.min("node").alias("anchor"), F.max("node").alias("last")]
        columns = entries.groupBy("column").agg(*node_range)
        shared_columns = store(columns.where("anchor < last").drop("last")).frame
        entries = store(
            salted_join(entries, shared_columns, ["column"], never_broadcast=True)
        ).frame
        members = store(
            entries.groupBy(_NODE_FIELDS).agg(F.min("anchor").alias("anchor"))
        ).frame

        family_links = create_local_dataframe(entries.sparkSession, [], _FOREST_SCHEMA)
        members = members.withColumn("is_loose", lit(True))
        if settle:
            family_links, members = self._within_families(members)
        sides = store(
            members.select("node", struct("anchor", "is_loose").alias("side"))
        )
        return (
            family_links,
            store(sides.look_up(entries.drop("anchor"), ["node"])).frame,
        )

    def _thinned(self, entries: DataFrame, columns: MaterializedResult) -> DataFrame:
        """Return the entries of the candidate ``columns``, replacing hot columns with sparser ones.

        Two similar nodes either still share a column, or both had a hot one and get signatures.
        """
        entries = columns.look_up(entries.drop("side"), ["column"])
        nodes = self._steps.store(
            entries.where("crowded").select(_NODE_FIELDS).distinct()
        )
        signature_entries = nodes.look_up(
            self._signature_columns(nodes.frame), ["node"]
        )
        return self._steps.keep(
            union_by_name(
                [entries.where("NOT crowded").drop("crowded"), signature_entries]
            )
        )

    def _signature_columns(self, nodes: DataFrame) -> DataFrame:
        """Return groups of candidate nodes that share a signature, keyed by their minimum node."""
        store = self._steps.store
        threshold = self._threshold
        signature_fn = partial(
            _compute_signatures, words=self._words, threshold=threshold
        )
        parts = store(
            self._blocks.visit(
                nodes.select(col("node").alias("row")), signature_fn, _SIGNATURE_SCHEMA
            )
        )
        exploded = parts.frame.withColumn("signature", explode("signature"))
        min_node = F.min("node").alias("column")
        member_count = count("*").alias("members")
        groups = store(
            exploded.groupBy("signature")
            .agg(min_node, member_count)
            .where("members > 1")
        )
        shared = store(groups.look_up(exploded, ["signature"]))

        is_small = col("members") <= _SPLIT_ROWS
        as_table = make_table_factory(_NODE_COLUMN_SCHEMA)
        shard = pmod("signature", lit(shared.rows // _SHARD_ROWS + 1))
        shards = (
            shared.frame.where(is_small).withColumn("shard", shard).groupBy("shard")
        )
        subgroups = shards.applyInArrow(
            lambda rows: as_table(_split_shard(rows, threshold)), _NODE_COLUMN_SCHEMA
        )
        return union_by_name(
            [subgroups, shared.frame.where(~is_small).select("node", "column")]
        ).distinct()

    def _within_families(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links within each family band, and the members flagged if still unresolved."""
        families = self._steps.store(
            members.groupBy("anchor").agg(self._bands(_FAMILY_BAND_ROWS))
        )
        members = families.look_up(members, ["anchor"])
        anchor_replicas = families.frame.select(
            col("anchor").alias("node"), "anchor", _explode_bands("bands")
        )
        banded_nodes = union_by_name(
            [members.withColumn("band", _node_band()), anchor_replicas]
        ).fillna(0, "copies")
        family_links = self._multiply(banded_nodes, struct("anchor", "band"), lit(0))

        roots = family_links.select("node", "tile.anchor", "root").hint("merge")
        is_unresolved = (col("bands") > 1) & (coalesce("root", "node") != col("anchor"))
        return family_links, members.join(roots, ["node", "anchor"], "left").withColumn(
            "is_loose", is_unresolved
        )

    def _across(self, entries: DataFrame) -> list[DataFrame]:
        """Return the links between sides. A side is the resolved or unresolved part of a family."""
        store = self._steps.store
        column_sides = store(
            entries.select("column", col("side").alias("other")).distinct()
        )
        candidates = salted_join(
            entries, column_sides.frame, ["column"], never_broadcast=True
        )
        candidates = candidates.where(
            (col("side") != col("other")) | col("side.is_loose")
        )
        candidates = store(candidates.select(*_NODE_FIELDS, "side", "other").distinct())
        if not candidates.rows:
            return []

        size_range = struct(
            F.min("size").alias("least"), F.max("size").alias("most")
        ).alias("sizes")
        side_pairs = candidates.frame.groupBy("side", "other").agg(
            self._bands(_SIDE_BAND_ROWS), size_range
        )
        reversed_pairs = side_pairs.toDF(
            "other", "side", "other_bands", "other_sizes"
        ).hint("merge")
        side_pairs = store(
            side_pairs.drop("sizes").join(reversed_pairs, ["side", "other"])
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        size_filtered = side_pairs.look_up(candidates.frame, ["side", "other"]).where(
            (col("size") * denominator >= col("other_sizes.least") * numerator)
            & (col("size") * numerator <= col("other_sizes.most") * denominator)
        )
        this_band = struct(col("side"), _node_band().alias("band"))
        other_band = struct(col("other").alias("side"), col("band"))
        tile = struct(
            least(this_band, other_band).alias("down"),
            greatest(this_band, other_band).alias("across"),
        )
        axis = (
            when(this_band < other_band, -1)
            .when(this_band > other_band, 1)
            .otherwise(0)
        )
        return [
            self._multiply(
                size_filtered.select("*", _explode_bands("other_bands")), tile, axis
            )
        ]

    def _bands(self, rows: int) -> Column:
        """Return the band count for a group of nodes, which bounds the shingles and rows per band."""
        weight = col("size") / self._band_shingles + 1 / rows
        return ceil(F.sum(least(weight, lit(1)))).alias("bands")

    def _multiply(
        self, banded_nodes: DataFrame, tile: Column, axis: Column
    ) -> DataFrame:
        """Fetch each node's shingle set into its tile, and link it to the minimum reachable node.

        ``axis`` is -1 for a tile's rows, 1 for its columns, and 0 where these are the same band.
        """
        assignments = banded_nodes.select(
            "node", "copies", tile.alias("tile"), axis.alias("edge")
        )
        fetch = partial(_fetch_shingles, words=self._words)
        schema = assignments.schema.toNullable()
        assignments = assignments.withColumnRenamed("node", "row")
        shingle_sets = self._blocks.visit(
            assignments, fetch, schema.add("set", "binary")
        )
        schema = f"{_FOREST_SCHEMA}, tile {schema['tile'].dataType.simpleString()}"
        as_table = make_table_factory(schema)
        threshold = self._threshold
        forests = shingle_sets.groupBy("tile").applyInArrow(
            lambda rows: as_table(_build_spanning_forest(rows, threshold)), schema
        )
        return self._steps.store(forests).frame

    def components(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        """Assign each node a ``component``, first contracting the star graphs returned by tiles."""
        store = self._steps.store
        node_aggs = [F.min("root").alias("star"), F.sum("links").alias("links")]
        stars = store(links.groupBy("node").agg(*node_aggs))

        def with_star_root(df: DataFrame) -> DataFrame:
            df = stars.look_up(df, ["node"], "left")
            return df.withColumn("star", coalesce("star", "node"))

        edges = with_star_root(links).select(
            col("star").alias("a"), col("root").alias("node")
        )
        star_components = connected_components(
            with_star_root(edges).select("a", col("star").alias("b"))
        )
        labelled = lookup_join(
            with_star_root(nodes),
            star_components.toDF("star", "component"),
            ["star"],
            "left",
        )
        component = coalesce("component", "star").alias("component")
        n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        return store(labelled.select("digest", "senior", component, n_links)).frame


def _filter_candidate_columns(entries: DataFrame) -> DataFrame:
    """Return the columns that still have candidate pairs. A family's resolved nodes count as one."""
    candidate_id = when(col("side.is_loose"), col("node")).otherwise(col("side.anchor"))
    candidate_counts = entries.groupBy("column").agg(
        count_distinct(candidate_id).alias("rivals")
    )
    is_hot = col("rivals") > _CROWDED_RIVALS
    return candidate_counts.where("rivals > 1").select(
        "column", is_hot.alias("crowded")
    )


def _node_band() -> Column:
    return pmod(xxhash64("node"), "bands")


def _explode_bands(band_count_col: str) -> Column:
    return explode(sequence(lit(0), col(band_count_col) - 1)).alias("band")


def _build_count_requests(block: Block, words: int, shards: int) -> list:
    """Return the block's distinct shingles and their counts, partitioned by shard.

    The high 32 bits of a hash select the shard, and only the low 32 bits are sent. Shingles that
    collide on both are counted together, which changes their order but not the result of the join.
    """
    shingles, _ = build_shingle_sets(block.texts, words)
    shingles.sort()
    run_offsets = arrays.find_run_offsets(shingles)
    distinct = shingles[run_offsets[:-1]]
    shard = (distinct >> 32) * shards >> 32
    shard_offsets = arrays.find_run_offsets(shard)
    packed = [
        arrays.pack_values(x.astype(np.uint32), shard_offsets)
        for x in (distinct, np.diff(run_offsets))
    ]
    return [
        np.full(len(shard_offsets) - 1, block.number),
        shard[shard_offsets[:-1]].astype(np.int32),
        *packed,
    ]


def _build_count_responses(asked: pa.Table) -> pa.Table:
    """Return each requested shingle's log-scaled total count as a byte: 0 if it occurs once."""
    columns, offsets = arrays.unpack_values(asked["columns"], dtype=np.uint32)
    counts, _ = arrays.unpack_values(asked["counts"], dtype=np.uint32)
    order = np.argsort(columns)
    run_offsets = arrays.find_run_offsets(columns[order])
    totals = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.float32)
    log_counts = np.empty(len(columns), np.uint8)
    log_counts[order] = np.repeat(
        (4 * np.log2(totals)).astype(np.uint8), np.diff(run_offsets)
    )
    return asked.select(["block", "shard"]).append_column(
        "levels", arrays.pack_values(log_counts, offsets)
    )


def _summarise_block(
    block: Block, answers: pa.Table, words: int, threshold: Fraction
) -> list:
    shingles, offsets = build_shingle_sets(block.texts, words)
    order = np.argsort(shingles)
    log_counts = np.empty(len(shingles), np.uint8)
    log_counts_by_hash, _ = arrays.unpack_values(answers.sort_by("shard")["levels"])
    log_counts[order] = np.repeat(
        log_counts_by_hash, np.diff(arrays.find_run_offsets(shingles[order]))
    )

    sizes = np.diff(offsets)
    n_unshared = np.diff(arrays.sizes_to_offsets(log_counts == 0)[offsets])
    lengths = prefix_lengths(sizes, threshold)
    digests = [None] * len(sizes)
    prefixes = [None] * len(sizes)
    for i in np.flatnonzero(n_unshared < lengths):
        doc_slice = slice(offsets[i], offsets[i + 1])
        rarest = np.argsort(log_counts[doc_slice], kind="stable")[
            n_unshared[i] : lengths[i]
        ]
        digests[i] = xxhash.xxh3_128_digest(shingles[doc_slice])
        prefixes[i] = shingles[doc_slice][rarest].view(np.int64)
    return [block.rows, block.table["doc_id"], sizes, digests, prefixes]


def _fetch_shingles(block: Block, seats: pa.Table, words: int) -> list:
    indices, inverse = np.unique(block.places(seats["row"]), return_inverse=True)
    shingle_sets = arrays.pack_values(
        *build_shingle_sets(block.texts.take(indices), words)
    )
    chunks = arrays.split_by_weight(arrays.byte_lengths(shingle_sets)[inverse], 8 << 20)
    fetched = pa.chunked_array(
        [shingle_sets.take(inverse[chunk]) for chunk in chunks], pa.binary()
    )
    return [*seats.drop_columns("block").columns, fetched]


def _compute_signatures(
    block: Block, wanted: pa.Table, words: int, threshold: Fraction
) -> list:
    texts = block.texts.take(block.places(wanted["row"]))
    results = []
    for chunk in arrays.split_by_bytes(texts, 1 << 19):
        shingles, offsets = build_shingle_sets(texts[chunk], words)
        parts = signatures.compute_part_signatures(shingles, offsets, threshold)
        row_offsets = np.arange(len(parts.owners) + 1)
        signatures_per_row = parts.signatures.shape[1]
        rings = arrays.pack_values(
            parts.rings.ravel(), row_offsets * signatures.RING_PARTS
        )
        signature_lists = pa.ListArray.from_arrays(
            row_offsets * signatures_per_row, parts.signatures.ravel()
        )
        nodes = wanted["row"][chunk].to_numpy()[parts.owners]
        results.append(
            [
                nodes,
                np.diff(offsets)[parts.owners],
                parts.counts,
                rings,
                signature_lists,
            ]
        )
    return [pa.chunked_array(column) for column in zip(*results)]


def _split_shard(shard: pa.Table, threshold: Fraction) -> list:
    shard = shard.sort_by([("signature", "ascending"), ("node", "ascending")])
    nodes, *attributes = (
        shard[name].to_numpy() for name in ("node", "signature", "size", "parts")
    )
    rings = arrays.unpack_values(shard["ring"], dtype=np.uint64)[0].reshape(
        len(nodes), -1
    )
    group_roots = signatures.find_candidate_groups(*attributes, rings, threshold)
    has_candidate = np.bincount(group_roots)[group_roots] > 1
    return [nodes[has_candidate], nodes[group_roots[has_candidate]]]


def _build_spanning_forest(tile: pa.Table, threshold: Fraction) -> list:
    nodes, first_indices = np.unique(tile["node"].to_numpy(), return_index=True)
    tile = tile.take(first_indices)
    adjacency = build_jaccard_adjacency(
        *arrays.unpack_values(tile["set"], dtype=np.uint64), threshold
    )
    np.fill_diagonal(adjacency, False)
    axes = tile["edge"].to_numpy()
    # A pair is counted only in the tile that has one of the two as a row and one as a column.
    link_counts = (adjacency & (axes[:, None] == -axes)) @ tile["copies"].to_numpy()
    linked = np.flatnonzero(adjacency.any(axis=1))
    roots = nodes[label_components(adjacency)]
    return [
        nodes[linked],
        roots[linked],
        link_counts[linked],
        tile["tile"][: len(linked)],
    ]
