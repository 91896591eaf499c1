"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis (2012) without materializing a table
of candidate pairs:

1. Documents with the same set size and rarest-first prefix are collapsed into one *group*.
2. Each group emits a posting per prefix shingle. A posting is kept only if another group has that
   shingle at a size and position that allow enough overlap.
3. A group's blocking key (``home``) is its most shared posting, so near duplicates fall into few
   blocks. Groups that may be similar are assigned to the *block pair* of their two blocking keys.
4. Groups are expanded to their members, the distinct shingle sets. Large block pairs are split
   into *tiles* of bounded size, each comparing one *chunk* from either side.
5. Each tile filters its group pairs, verifies their member pairs, and returns only link counts and
   a spanning forest.

Link counts require every tile, but connected components don't: a large block pair first verifies a
band of tiles, and then only compares sets that the band has not connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray
from barograph.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELD,
    doc_id,
    apply_keep_decisions,
    select_keyed_texts,
    materialize_parquet,
    with_row_id,
)
from barograph.llm.shingles import ShingleOrder, SimilarityConfig, intersection_sizes
from barograph.llm.tasks import (
    Columns,
    split_batches_by_size,
    map_groups,
    map_texts,
    share,
)
from barograph.operators.components import (
    connected_components,
    union_find_roots,
    with_component,
)
from barograph.operators.salting import SaltedGroups, salted_join
from barograph.session import materialize_lookup_table, materialize

# Approximate shingle and set limits for one side of a tile. Whichever is reached first applies.
SHINGLES_PER_TILE = 500_000
SETS_PER_TILE = 1_000

# Capacity of one side of a tile. A set's load is the amount of this capacity that it uses.
_TILE_CAPACITY = 10**6
# The band pairs each chunk with the other side's chunks at these offsets, with wraparound.
_BAND_OFFSETS = (-1, 0, 1)

_SIDE_KEYS = ["home", "host"]
_BLOCK_PAIR_KEYS = ["low_home", "high_home"]
_TILE_KEYS = [*_BLOCK_PAIR_KEYS, "low_piece", "high_piece"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = SETS_PER_TILE,
    count_links: bool = True,
) -> DataFrame:
    """Link all similar documents and label the resulting connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's
    smallest id), ``n_links`` (the number of other similar rows) and ``kept``, which is true for
    exactly one row per component, a row with that id. Null and blank texts are never linked.
    Repeated rows link to each other. ``component_id`` is null only if all ids in the component are.

    Exact duplicates add only per-row cost. Counting links among ``m`` distinct near duplicates
    takes ``O(m * m)`` work, distributed across tiles. If ``count_links`` is false, ``n_links`` is
    omitted, the other columns are unchanged, and connected near duplicates take ``O(m)`` work.
    """
    return (
        _mark_duplicates(docs, similarity, tile_sets, count_links)
        .select(doc_id(), "*")
        .drop(ROW_KEY)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all input columns."""
    return apply_keep_decisions(
        docs, _mark_duplicates(docs, similarity, SETS_PER_TILE, count_links=False)
    )


def _mark_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, tile_sets: int, count_links: bool
) -> DataFrame:
    texts = select_keyed_texts(docs)
    signatures = materialize_parquet(
        _compute_signatures(texts, similarity, crowd=10 * tile_sets)
    )
    rows = signatures.drop("prefix", "uncrowded")
    has_shingles = F.col("size") > 0

    by_digest = SaltedGroups(rows.filter(has_shingles), ["set_digest"], ["place"])
    sort_key = F.struct(doc_id().isNull().alias("unnamed"), ROW_KEY, "place")
    distinct_sets = materialize(
        by_digest.agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.max("size").alias("set_size"),
            F.max("group").alias("group"),
        ).withColumn("node", F.col("first.place"))
    )

    block_pairs = _assign_block_pairs(
        _build_candidate_postings(signatures.filter(has_shingles), similarity),
        similarity,
    )
    members = distinct_sets.select(
        "group", "node", "copies", "set_size", f"first.{ROW_KEY}"
    )
    candidates = materialize(salted_join(members, block_pairs, ["group"], ["node"]))
    tiling = _Tiling(texts, similarity, tile_sets)
    links = (
        tiling.all_links(candidates)
        if count_links
        else tiling.spanning_links(candidates)
    )

    representative = F.coalesce("keeper", "first")
    non_blank_rows = by_digest.join(
        distinct_sets.join(
            _select_representatives(links, distinct_sets), "node", "left"
        )
    ).select(
        ROW_KEY,
        F.col("size").alias("n_shingles"),
        representative[ROW_KEY]["doc_id"].alias("component_id"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        (representative["place"] == F.col("place")).alias("kept"),
    )
    blank_rows = rows.filter(~has_shingles).select(
        ROW_KEY, "size", doc_id(), F.lit(0), F.lit(True)
    )
    decisions = non_blank_rows.union(blank_rows)
    return decisions if count_links else decisions.drop("n_links")


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, crowd: int
) -> DataFrame:
    """Compute the digest, ``size``, ``prefix`` and ``group`` of each row's shingle set."""
    broadcast_order = share(
        texts.sparkSession, ShingleOrder.count(texts, similarity, crowd)
    )

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.sets(batch["text"])
        prefixes = [
            broadcast_order.value.prefix(
                shingles, similarity.prefix_length(len(shingles))
            )
            for shingles in shingle_sets
        ]
        return {
            ROW_KEY: batch[ROW_KEY],
            "set_digest": [
                blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
            ],
            "size": [len(shingles) for shingles in shingle_sets],
            "prefix": RaggedArray.of_rows(
                [prefix for prefix, _ in prefixes]
            ).to_lists(),
            "uncrowded": [num_rare for _, num_rare in prefixes],
        }

    schema = "set_digest binary, size bigint, prefix array<bigint>, uncrowded int"
    signatures = with_row_id(
        map_texts(texts, compute_batch_signatures, f"{ROW_KEY_FIELD}, {schema}")
    )
    return signatures.withColumn("group", F.xxhash64("size", "prefix"))


def _build_candidate_postings(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return prefix postings that pass the length and position filters, with each group's ``home``.

    Hot shingles always have candidate matches, so their postings are salted and kept without being
    shuffled to a single partition. Postings of a ``mixed`` group (one with several distinct sets)
    are also always kept, since its members may match each other.
    """
    size = F.col("size")
    max_match_size = F.col("reach")
    position = F.col("position")
    set_hash = F.xxhash64("set_digest")
    groups = signatures.groupBy("group", "size", "prefix", "uncrowded").agg(
        (F.min(set_hash) != F.max(set_hash)).alias("mixed")
    )
    postings = groups.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).select(
        *("shingle", "group", "size", "mixed"),
        similarity.reach(size, position).alias("reach"),
        F.when(position >= F.col("uncrowded"), F.col("group")).alias("salt"),
    )
    size_window = Window.partitionBy("shingle", "salt").orderBy("size")
    preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_candidate = (F.max(max_match_size).over(preceding_window) >= size) | (
        F.lead(size).over(size_window) <= max_match_size
    )
    is_hot = F.isnotnull("salt")
    most_shared = F.max(F.struct(is_hot, "sharers", "shingle")).over(
        Window.partitionBy("group")
    )
    window_columns = {
        "has_partner": has_candidate,
        "sharers": F.count("*").over(full_window),
    }
    candidate_postings = postings.withColumns(window_columns).filter(
        F.col("has_partner") | F.col("mixed") | is_hot
    )
    return materialize(
        candidate_postings.withColumn("home", most_shared["shingle"]).drop(
            *window_columns
        )
    )


def _assign_block_pairs(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each group to every block pair where it may match, with the shared ``shingles``."""
    block_stats = postings.groupBy("shingle", F.col("home").alias("host")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("residents"),
    )
    is_self_match = (
        (F.col("host") == F.col("home")) & (F.col("residents") == 1) & ~F.col("mixed")
    )
    return (
        salted_join(postings, block_stats, ["shingle"], ["salt"])
        .filter(
            (F.col("least_size") <= F.col("reach"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .filter(~is_self_match)
        .groupBy("group", "size", "home", "host")
        .agg(F.collect_set("shingle").alias("shingles"))
        .filter(F.array_size("shingles") >= similarity.witnesses(F.col("size")))
        .select("group", "shingles", *_SIDE_KEYS)
    )


@dataclass(frozen=True)
class _Tiling:
    """Verifies *candidates*, the shingle sets assigned to block pairs, tile by tile.

    Each candidate is compared with those whose own block (``home``) is its target block (``host``).
    """

    texts: DataFrame
    similarity: SimilarityConfig
    tile_sets: int

    def all_links(self, candidates: DataFrame) -> DataFrame:
        """Return the links from every tile. Each pair of sets is compared in at most one tile."""
        return self._links(candidates, F.sequence(F.lit(0), F.col("other_pieces") - 1))

    def spanning_links(self, candidates: DataFrame) -> DataFrame:
        """Return enough links to produce the same connected components as :meth:`all_links`."""
        modulus = F.least("own_pieces", "other_pieces")
        last_chunk = F.col("other_pieces") - 1
        band = [
            F.sequence(F.pmod(F.col("piece") + offset, modulus), last_chunk, modulus)
            for offset in _BAND_OFFSETS
        ]
        links = self._links(candidates, F.array_distinct(F.concat(*band)))

        exceeds_band = (F.col("own_pieces") > len(_BAND_OFFSETS)) & (
            F.col("other_pieces") > len(_BAND_OFFSETS)
        )
        remaining = (
            self._in_pieces(candidates).filter(exceeds_band).select(candidates.columns)
        )
        if remaining.isEmpty():
            return links
        return links.union(self.all_links(self._still_apart(remaining, links)))

    def _still_apart(self, candidates: DataFrame, links: DataFrame) -> DataFrame:
        """Split block pairs to skip comparisons within a component that fills a chunk (``clan``)."""
        labelled = materialize(
            with_component(candidates, links.select("node", "other"))
        )
        large_component = F.when(
            F.sum(self._load) >= _TILE_CAPACITY, F.col("component")
        ).alias("clan")
        tagged = SaltedGroups(
            labelled, [*_SIDE_KEYS, "component"], ["node"]
        ).with_figures(large_component)
        other_components = (
            tagged.select("host", "home", "clan")
            .distinct()
            .toDF(*_SIDE_KEYS, "other_clan")
        )
        sub_block_keys = {
            "home": F.xxhash64("home", "host", "clan"),
            "host": F.xxhash64("host", "home", "other_clan"),
        }
        needs_comparison = F.coalesce(F.col("clan") != F.col("other_clan"), F.lit(True))
        remaining = salted_join(tagged, other_components, _SIDE_KEYS, ["node"]).filter(
            needs_comparison
        )
        return materialize(
            remaining.withColumns(sub_block_keys).select(candidates.columns)
        )

    @property
    def _load(self) -> Column:
        tile_fraction = F.least(F.col("set_size") / SHINGLES_PER_TILE, F.lit(0.25))
        return F.ceil(
            F.greatest(tile_fraction, F.lit(1 / self.tile_sets)) * _TILE_CAPACITY
        )

    def _in_pieces(self, candidates: DataFrame) -> DataFrame:
        """Add a chunk index (``piece``) and per-side chunk counts (``own_pieces``, ``other_pieces``)."""
        block_pair_columns = {
            "low_home": F.least(*_SIDE_KEYS),
            "high_home": F.greatest(*_SIDE_KEYS),
        }

        def count_chunks(prefix: str) -> Column:
            load = F.sum(F.when(F.col("home") == F.col(f"{prefix}_home"), self._load))
            return F.ceil(load / _TILE_CAPACITY).alias(f"{prefix}_pieces")

        def get_chunk_count(side: str) -> Column:
            is_low = F.col(side) == F.col("low_home")
            return F.when(is_low, F.col("low_pieces")).otherwise(F.col("high_pieces"))

        return (
            SaltedGroups(
                candidates.withColumns(block_pair_columns), _BLOCK_PAIR_KEYS, ["node"]
            )
            .with_figures(count_chunks("low"), count_chunks("high"))
            .withColumns(
                {
                    "own_pieces": get_chunk_count("home"),
                    "other_pieces": get_chunk_count("host"),
                }
            )
            .withColumn("piece", F.pmod(F.xxhash64("node"), F.col("own_pieces")))
        )

    def _links(self, candidates: DataFrame, other_chunks: Column) -> DataFrame:
        verify = partial(_verify_tile, self.similarity)
        schema = "node bigint, other bigint, links bigint"
        return materialize(
            map_groups(
                self._tiles(candidates, other_chunks), _TILE_KEYS, verify, schema
            )
        )

    def _tiles(self, candidates: DataFrame, other_chunks: Column) -> DataFrame:
        """Assign each candidate to one tile per element of ``other_chunks`` and join its text."""
        own_chunk = F.col("piece")
        other_chunk = F.col("other_piece")
        is_same_block = F.col("home") == F.col("host")
        on_right = (F.col("home") > F.col("host")) | (
            is_same_block & (own_chunk > other_chunk)
        )
        paired = self._in_pieces(candidates).withColumn(
            "other_piece", F.explode(other_chunks)
        )
        assignments = paired.select(
            *_BLOCK_PAIR_KEYS,
            F.when(on_right, other_chunk).otherwise(own_chunk).alias("low_piece"),
            F.when(on_right, own_chunk).otherwise(other_chunk).alias("high_piece"),
            (~on_right).alias("on_left"),
            (on_right | (is_same_block & (own_chunk == other_chunk))).alias("on_right"),
            *("node", "copies", "group", "shingles"),
        )
        candidate_keys = materialize_lookup_table(
            candidates.select(ROW_KEY, "node").distinct()
        )
        texts = (
            self.texts.join(candidate_keys, ROW_KEY)
            .drop(ROW_KEY)
            .dropDuplicates(["node"])
        )
        return assignments.join(texts, "node")


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    """Return each linked node's link count (``links``) and component root (``other``) in a tile."""
    nodes = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )

    _, first_indices, group_ids = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    prefixes = RaggedArray.of_lists(tile["shingles"].combine_chunks()).take(
        first_indices
    )
    all_groups = np.arange(len(first_indices))
    group_pairs = (intersection_sizes(prefixes, all_groups, all_groups) > 0) | np.eye(
        len(first_indices), dtype=bool
    )
    adjacency = group_pairs[np.ix_(group_ids[left], group_ids[right])]
    if np.array_equal(left, right):
        adjacency = np.triu(adjacency, 1)

    if adjacency.any():
        batches = split_batches_by_size(tile.select(["text"]).to_batches())
        shingle_sets = RaggedArray.of_rows(
            [
                shingles
                for batch in batches
                for shingles in similarity.sets(batch["text"])
            ]
        )
        sizes = shingle_sets.lengths
        adjacency &= similarity.holds(
            intersection_sizes(shingle_sets, left, right),
            sizes[left, None],
            sizes[right],
        )

    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += adjacency @ row_counts[right]
    link_counts[right] += row_counts[left] @ adjacency
    rows, columns = np.nonzero(adjacency)
    roots = union_find_roots(np.column_stack([left[rows], right[columns]]), len(nodes))
    return {
        "node": nodes[link_counts > 0],
        "other": nodes[roots][link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


def _select_representatives(links: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return each linked set's component representative (``keeper``) and total ``links``.

    ``links`` counts links to rows of other sets only.
    """
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "other"))
    members = components.join(link_counts, "node").join(
        distinct_sets.select("node", "first"), "node"
    )
    by_component = SaltedGroups(materialize(members), ["component"], ["node"])
    return by_component.with_figures(F.min("first").alias("keeper")).drop(
        "first", "component"
    )
