"""Exact Jaccard similarity self-join on word n-grams, computed as a blocked matrix product.

The incidence matrix has one row per distinct text and one column per shingle. It is multiplied by
its transpose only where a match is possible:

1. Prefix filtering: each text indexes its first shingles in hash order. Its size determines how
   many of those it must share with any match, so it can skip one fewer than that number. It skips
   the most frequent ones.
2. Blocking: the remaining shared columns are grouped into blocks, each keyed by the first text that
   indexed them. Every matching pair shares a block, and texts that share only boilerplate are not
   assigned to any.
3. Tiling: a large block is split into strips of rows, and each pair of strips forms a tile. A tile
   multiplies the full rows and keeps the pairs whose overlap meets the threshold for their sizes.
4. Pruning: connected components need no edges between rows that are already connected. A block's
   first strip is compared with every strip, which connects a group of near-duplicates. After that,
   only rows outside the block's largest component are compared with the rest. The cost of such a
   group is therefore linear in its size rather than quadratic.

Shingles are compared by their 64-bit fingerprints.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from sensorgrid.llm.components import connected_components
from sensorgrid.llm.sparse_product import overlap_counts
from sensorgrid.llm.steps import (
    map_slices,
    quoted_col,
    stored,
    materialize_and_clean_up,
    text_digest,
    text_or_empty,
)
from sensorgrid.llm.words import Words, ngram_hashes, sizes_to_offsets
from sensorgrid.runtime import get_shuffle_partitions

STRIP_ROWS = 256
_STRIP_SHINGLES = 2**19

# Beyond the number of shingles a match may lack, a text's prefix holds 64 plus 1/20 of its size.
# A longer prefix would prune texts with a higher proportion of boilerplate at the cost of a larger
# shuffle; it would not change the results.
_SPARE_SHINGLES, _SPARE_DIVISOR = 64, 20

_CANDIDATE_COLUMNS = ("node", "first_id", "copies", "size", "text")


@dataclass(frozen=True)
class JaccardConfig:
    """Two texts match if their `n`-word shingles have a Jaccard similarity of at least `percent`%.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `n` words is a
    single shingle. A blank or null text has no shingles and matches nothing.
    """

    n: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"n must be positive and percent from 1 to 100: {self}")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle fingerprints of each text."""
        words = Words.of(texts)
        hashes = words.hashes(lower=True)
        ngrams, sets = ngram_hashes(hashes, self.n), []
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start < self.n:
                shingles = ngram_hashes(hashes[start:end], max(end - start, 1))
            else:
                shingles = np.sort(ngrams[start : end - self.n + 1])
                shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
            sets.append(shingles.view(np.int64))
        return sets

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with a match, which is also a match's minimum size."""
        return -(-sizes * self.percent // 100)

    def n_spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of prefix shingles beyond the number that a match may lack.

        The prefixes of two matching sets share at least the smaller of their two spare counts.
        """
        return np.minimum(
            self.least_overlap(sizes), _SPARE_SHINGLES + sizes // _SPARE_DIVISOR
        )


@dataclass(frozen=True)
class _TileEdges:
    """Matching pairs of rows within a tile."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray
    union: np.ndarray


def similarity_components(
    docs: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Each row is treated as a separate document, even if its id is duplicated or null.
    `component_id` is null only if every id in the component is null. Texts are never truncated.
    Other columns are ignored, and empty input returns no rows. `strip_rows` limits the tile height
    and does not affect the result.
    """
    rows = _add_text_keys(docs, id_col, text_col)
    clusters = _cluster_texts(
        rows, similarity, strip_rows, _components_from_spanning_edges
    )
    return _join_components_to_rows(rows, clusters).drop("n_links")


def similarity_components_with_degree(
    docs: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Return `similarity_components` plus `n_links`, the number of other rows each row matches.

    Counting requires every tile, so the cost is quadratic in the size of a group of distinct
    near-duplicates. Tiles emit one row per text instead of one per pair, and exact duplicates add
    no cost.
    """
    rows = _add_text_keys(docs, id_col, text_col)
    return _join_components_to_rows(
        rows, _cluster_texts(rows, similarity, strip_rows, _components_from_all_edges)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per component of `similarity_components`.

    The row with the smallest id is kept; ties on both id and text are broken arbitrarily. Texts
    with no words match nothing and are all kept.
    """
    rows = _add_text_keys(docs, id_col, text_col)
    clusters = _cluster_texts(
        rows, similarity, STRIP_ROWS, _components_from_spanning_edges
    )
    representatives = _select_representative_rows(
        rows, clusters.where("leads AND size > 0")
    )
    representatives = stored(representatives.select("digest", "copies", "row"))
    retained_dfs = [
        representatives.where("copies = 1"),
        representatives.where("copies > 1").dropDuplicates(["digest"]),
        rows.where(~col("text").rlike(r"[^\x20\x09-\x0D]")),
    ]
    unique, deduplicated, blank = (df.select("row.*") for df in retained_dfs)
    return unique.union(deduplicated).union(blank)


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Return each matching pair of distinct texts once: `left_id`, `right_id`, `overlap`, `jaccard`.

    A text is identified by the smallest id among its exact duplicates, and `left_id <= right_id`.
    """

    def emit_pairs(tile: pa.Table, links: _TileEdges) -> dict:
        ids = tile["first_id"]
        return {
            "one": ids.take(links.left),
            "other": ids.take(links.right),
            "overlap": links.overlap,
            "jaccard": links.overlap / links.union,
        }

    rows = _add_text_keys(docs, id_col, text_col)
    tiles = _build_all_tiles(
        _find_candidates(
            rows, _distinct_texts(rows, similarity), similarity, strip_rows
        )
    )
    pairs = _multiply(
        tiles,
        similarity,
        emit_pairs,
        "one bigint, other bigint, overlap bigint, jaccard double",
    )
    ids = sort_array(array("one", "other"))
    return pairs.select(
        ids[0].alias("left_id"), ids[1].alias("right_id"), "overlap", "jaccard"
    )


def _add_text_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        text_or_empty(text_col).alias("text"),
        quoted_col(id_col).cast("bigint").alias("id"),
        text_digest(text_or_empty(text_col)).alias("digest"),
        struct("*").alias("row"),
    )


def _join_components_to_rows(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    has_words = col("size") > 0
    return rows.join(clusters, "digest").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        when(has_words, col("component_id")).otherwise(col("id")).alias("component_id"),
        when(has_words, col("n_links")).otherwise(0).alias("n_links"),
    )


def _select_representative_rows(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Select the rows that match the `digest` and `first_id` of `texts`.

    Including the id in the join key spreads exact duplicates across partitions to avoid skew.
    """
    join_condition = (col("digest") == col("its_digest")) & col("id").eqNullSafe(
        col("first_id")
    )
    return rows.join(
        texts.withColumnRenamed("digest", "its_digest").hint("shuffle_hash"),
        join_condition,
    )


def _distinct_texts(rows: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return one `node` per distinct text, with its prefix shingles in `posted`.

    Any match shares at least `needed` of those shingles.
    """

    def compute_prefixes(texts: pa.Array, ids: pa.Array, digests: pa.Array) -> list:
        sets = similarity.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlap = similarity.least_overlap(sizes)
        prefix_lengths = sizes - min_overlap + similarity.n_spare(sizes)
        prefixes = np.concatenate(
            [shingles[:n] for shingles, n in zip(sets, prefix_lengths)]
        )
        prefixes = pa.LargeListArray.from_arrays(
            sizes_to_offsets(prefix_lengths), prefixes
        )
        return [ids, digests, sizes, similarity.n_spare(min_overlap), prefixes]

    schema = (
        "id bigint, digest binary, size bigint, needed bigint, posted array<bigint>"
    )
    texts = (
        map_slices(rows.drop("row"), compute_prefixes, schema)
        .groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("size", "needed", "posted")),
        )
    )
    return stored(texts.withColumn("node", monotonically_increasing_id()))


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Assign each `node`, with its `size`, to every `block` that may contain a match."""
    postings = texts.select("node", explode("posted").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("height"), F.min("node").alias("block")
    )
    # Joining against a materialized table lets AQE split the skewed partition of a hot shingle.
    shared_postings = postings.join(
        stored(shingle_stats.where("height > 1")).hint("shuffle_hash"), "shingle"
    )
    posting_counts = shared_postings.groupBy("node", "height", "block").count()
    by_frequency_desc = Window.partitionBy("node").orderBy(
        desc("height"), desc("block")
    )
    return (
        posting_counts.join(texts.select("node", "size", "needed"), "node")
        .withColumn("passed", F.sum("count").over(by_frequency_desc))
        .where("passed >= needed")
        .select("node", "size", "block")
        .distinct()
    )


def _n_strips(n_rows: Column, n_shingles: Column, strip_rows: int) -> Column:
    strips_needed = greatest(n_rows / strip_rows, n_shingles / _STRIP_SHINGLES)
    return least(ceil(strips_needed), n_rows)


def _collect_blocks_by_node(
    members: DataFrame, similarity: JaccardConfig, strip_rows: int
) -> DataFrame:
    """Collect each node's `blocks` that contain another text of similar size, with `n_strips`.

    This length filter avoids shuffling a long document to the block of every short text it quotes.
    """
    # A size band is wider than the size ratio of any matching pair, so matches always fall in the
    # same or adjacent bands.
    members = members.withColumn("band", floor(log(101 / similarity.percent, "size")))
    bands = members.groupBy("block", "band").agg(
        count("*").alias("n"), F.sum("size").alias("size")
    )
    blocks = bands.groupBy("block").agg(
        map_from_entries(collect_list(struct("band", "n"))).alias("heights"),
        _n_strips(F.sum("n"), F.sum("size"), strip_rows).alias("n_strips"),
    )
    nearby_band_counts = [
        try_element_at("heights", col("band") + offset) for offset in (-1, 0, 1)
    ]
    return (
        members.join(stored(blocks), "block")
        .where(sum(map(zeroifnull, nearby_band_counts)) > 1)
        .groupBy("node")
        .agg(collect_list(struct("block", "n_strips")).alias("blocks"))
    )


def _find_candidates(
    rows: DataFrame, texts: DataFrame, similarity: JaccardConfig, strip_rows: int
) -> DataFrame:
    """Return each `node` that may have a match, with its `text` and `blocks`."""
    members = materialize_and_clean_up(lambda: _assign_blocks(texts))
    candidates = _collect_blocks_by_node(members, similarity, strip_rows).join(
        texts, "node"
    )
    return (
        _select_representative_rows(rows, candidates)
        .select(*_CANDIDATE_COLUMNS, "blocks")
        .dropDuplicates(["node"])
    )


def _hash_to_strip(n_strips: Column | str) -> Column:
    return pmod(xxhash64("node"), n_strips)


def _assign_tiles(
    members: DataFrame, strip: Column, n_leading: Column, *extra_cols: Column
) -> DataFrame:
    """Replicate each text to its tiles, keyed by (`block`, `low`, `high`).

    Only tiles that include at least one of the first `n_leading` strips are generated.
    """
    n_paired_strips = when(strip < n_leading, col("n_strips")).otherwise(n_leading)
    paired_strip = explode(sequence(lit(0), n_paired_strips - 1)).alias("facing")
    replicated = members.select(
        *_CANDIDATE_COLUMNS, "block", *extra_cols, strip.alias("strip"), paired_strip
    )
    tile_coords = {"low": least("strip", "facing"), "high": greatest("strip", "facing")}
    return replicated.withColumns(tile_coords).drop("facing")


def _build_all_tiles(candidates: DataFrame) -> DataFrame:
    """Build every tile. Each text carries its `earlier` blocks so a pair is counted only once."""
    earlier_blocks = F.filter(
        "blocks.block", lambda block_id: block_id < col("block")
    ).alias("earlier")
    members = candidates.select("*", inline("blocks"))
    return _assign_tiles(
        members, _hash_to_strip("n_strips"), col("n_strips"), earlier_blocks
    )


def _multiply(
    tiles: DataFrame,
    similarity: JaccardConfig,
    emit: Callable[[pa.Table, _TileEdges], dict],
    schema: str,
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return pa.table(emit(tile, _find_tile_edges(tile, similarity)))

    tile_key = ["block", "low", "high"]
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *tile_key
    )
    return repartitioned.groupBy(*tile_key).applyInArrow(process_tile, schema)


def _find_tile_edges(tile: pa.Table, similarity: JaccardConfig) -> _TileEdges:
    """Find the edges between a tile's two strips, excluding those reported by an earlier block."""
    strip, low, high = (tile[name].to_numpy() for name in ("strip", "low", "high"))
    left = np.flatnonzero(strip == low)
    right = np.flatnonzero(strip == high)

    def count_overlaps(sets: list[np.ndarray]) -> np.ndarray:
        return overlap_counts([sets[row] for row in left], [sets[row] for row in right])

    sets = similarity.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in sets])
    overlap = count_overlaps(sets)
    union = sizes[left, None] + sizes[right] - overlap
    is_match = 100 * overlap >= similarity.percent * union
    if low[0] == high[0]:
        is_match &= left[:, None] < right
    if "earlier" in tile.column_names:
        earlier_blocks = tile["earlier"].combine_chunks()
        if len(earlier_blocks.flatten()):
            is_match &= (
                count_overlaps(earlier_blocks.to_numpy(zero_copy_only=False)) == 0
            )
    left_idx, right_idx = np.nonzero(is_match)
    return _TileEdges(
        left[left_idx], right[right_idx], overlap[is_match], union[is_match]
    )


def _summarise_tile(tile: pa.Table, links: _TileEdges) -> dict:
    """Return each matched node with its component's smallest node and its degree in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    min_nodes = nodes.copy()
    degrees = np.zeros(len(nodes), np.int64)
    np.minimum.at(min_nodes, labels, nodes)
    np.add.at(degrees, src, copies[dst])
    has_edges = degrees > 0
    return {
        "node": nodes[has_edges],
        "parent": min_nodes[labels][has_edges],
        "links": degrees[has_edges],
    }


def _summarise_tiles(tiles: DataFrame, similarity: JaccardConfig) -> DataFrame:
    schema = "node bigint, parent bigint, links bigint"
    return stored(_multiply(tiles, similarity, _summarise_tile, schema))


def _find_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges.where("node != parent").select("node", "parent"))


def _components_from_all_edges(
    candidates: DataFrame, similarity: JaccardConfig, _: int
) -> DataFrame:
    """Return each matched `node` with its `root` (null for root nodes) and degree (`links`)."""
    summaries = _summarise_tiles(_build_all_tiles(candidates), similarity)
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    return degrees.join(_find_roots(summaries), "node", "left")


def _components_from_spanning_edges(
    candidates: DataFrame, similarity: JaccardConfig, strip_rows: int
) -> DataFrame:
    """Return the same roots as `_components_from_all_edges`, with `links` left null.

    Only the tiles that can merge components are computed.
    """
    members = stored(candidates).select(*_CANDIDATE_COLUMNS, inline("blocks"))
    roots = _find_roots(
        _summarise_tiles(
            _assign_tiles(members, _hash_to_strip("n_strips"), lit(1)), similarity
        )
    )

    large_block_members = (
        members.where("n_strips > 1").drop("n_strips").join(roots, "node", "left")
    )
    large_block_members = large_block_members.withColumn(
        "root", coalesce("root", "node")
    )
    multi_component_blocks = stored(
        _find_multi_component_blocks(large_block_members, strip_rows)
    )
    if not multi_component_blocks.isEmpty():
        n_outer = col("n_outer")
        core_strip = n_outer + _hash_to_strip(col("n_strips") - n_outer)
        strip = when(col("root") == col("core"), core_strip).otherwise(
            _hash_to_strip(n_outer)
        )
        summaries = _summarise_tiles(
            _assign_tiles(
                large_block_members.join(multi_component_blocks, "block"),
                strip,
                n_outer,
            ),
            similarity,
        )
        roots = _find_roots(summaries.select("node", "parent").union(roots))
    return roots.withColumn("links", lit(None).cast("bigint"))


def _find_multi_component_blocks(members: DataFrame, strip_rows: int) -> DataFrame:
    """Find blocks that contain several components, with the largest one identified as `core`.

    The other components occupy the first `n_outer` strips, and the core occupies the remaining
    strips up to `n_strips`.
    """
    component_sizes = members.groupBy("block", "root").agg(
        count("*").alias("n"), F.sum("size").alias("size")
    )
    blocks = component_sizes.groupBy("block").agg(
        F.max(struct("size", "n", "root")).alias("core"),
        *(F.sum(name).alias(name) for name in ("n", "size")),
    )
    n_core = _n_strips(col("core.n"), col("core.size"), strip_rows)
    n_outer = _n_strips(expr("n - core.n"), expr("size - core.size"), strip_rows)
    return blocks.where("n > core.n").select(
        "block",
        col("core.root").alias("core"),
        n_outer.alias("n_outer"),
        (n_outer + n_core).alias("n_strips"),
    )


def _cluster_texts(
    rows: DataFrame,
    similarity: JaccardConfig,
    strip_rows: int,
    find_components: Callable[[DataFrame, JaccardConfig, int], DataFrame],
) -> DataFrame:
    """Return each distinct text with `component_id`, `n_links` and a representative flag, `leads`."""

    def build_clusters() -> DataFrame:
        texts = _distinct_texts(rows, similarity)
        candidates = _find_candidates(rows, texts, similarity, strip_rows)
        return _with_representatives(
            texts, find_components(candidates, similarity, strip_rows)
        )

    return materialize_and_clean_up(build_clusters)


def _with_representatives(texts: DataFrame, components: DataFrame) -> DataFrame:
    with_roots = texts.join(components, "node", "left").select(
        "digest",
        "size",
        "first_id",
        "copies",
        coalesce("root", "node").alias("root"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    with_roots = stored(with_roots)
    sort_key = struct(col("first_id").isNull().alias("unnamed"), "first_id", "digest")
    representatives = stored(
        with_roots.groupBy("root").agg(F.min(sort_key).alias("leader"))
    )
    return with_roots.join(representatives, "root").select(
        *with_roots.drop("root").columns,
        col("leader.first_id").alias("component_id"),
        (col("leader.digest") == col("digest")).alias("leads"),
    )
