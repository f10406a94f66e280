"""Near-duplicate detection using MinHash LSH, star-graph candidates and verification on full shingle sets.

1. Each text is sketched once. Texts with identical shingle sets collapse into one node, so any
   number of exact duplicates costs a single aggregation.
2. The nodes of an LSH bucket form a star graph around the smallest node, the hub. Comparing each
   node with its hubs yields at most one candidate pair per node and band, regardless of bucket size.
3. Similarity is not transitive: two members of a star can match even if neither matches the hub.
   Members outside a star's largest group (probes) are therefore compared with its other members.
   Nothing is capped, so the groups equal those from an all-pairs comparison within each bucket.

Candidate pairs are prefiltered with parity bitmaps in tiles of bounded size, and only those that
could connect different groups are emitted as rows. Step 3 is free for a star that is already a
single group. Otherwise it costs a few machine-word operations per probe-member pair, so a star too
large for one tile is first pruned in linear time. Each probe is checked against its closest member
in one block, which resolves the outliers of a dense near-duplicate cluster. A shingle frequency
count then excludes nodes with too much unique text to match anything, such as pages that share
only a template.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.frames import broadcast_if_small_by_count
from cohortloom.llm.batches import map_text_batches
from cohortloom.llm.components import connected_components
from cohortloom.llm.documents import (
    MAX_BROADCAST_ROWS,
    document_key,
    prepare_join_side,
    row_hash,
    sanitize_text,
    row_struct,
)
from cohortloom.llm.minhash import (
    NUM_BINS,
    SimilaritySettings,
    compute_lsh_buckets,
    fold_bitmaps,
    parity_bitmap,
    compute_shingle_sets,
    compute_signatures,
)
from cohortloom.workspace import materialize, temporary_tables

TILE_SIZE = 1024

Materializer = Callable[[DataFrame], DataFrame]


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group near duplicates and return doc_id, n_shingles, component_id and kept for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true when that
    is the row's own id.

    Text is split on ASCII whitespace, with A to Z lowercased. Text that is null or has no words has
    no shingles and matches nothing. Null ids are ignored when choosing `component_id`, so such a row
    is kept only if every id in its group is null. Rows with duplicate ids are matched on text alone,
    and each gets its own output row. Extra columns are ignored, and empty input gives an empty result.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each group and breaking ties by content.

    All columns are preserved. Documents with no words are deduplicated only on identical id and text.
    """
    key_stats = (
        _assign_duplicate_groups(docs, similarity)
        .groupBy("key")
        .agg(F.every("leads").alias("leads"), F.count("*").alias("n"))
    )
    duplicates = materialize(key_stats.filter("NOT leads OR n > 1"), "surplus-copies")
    keyed = docs.select(
        row_struct(), document_key().alias("key"), row_hash(docs).alias("content")
    )
    duplicate_keys = broadcast_if_small_by_count(
        duplicates.select("key"), MAX_BROADCAST_ROWS
    )
    deduplicated = keyed.join(duplicate_keys, "key", "left_anti").select("row")
    tied_keys = duplicates.filter("leads").select("key")
    if not tied_keys.isEmpty():
        tied_rows = keyed.join(
            broadcast_if_small_by_count(tied_keys, MAX_BROADCAST_ROWS),
            "key",
            "left_semi",
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key")
            .agg(F.min_by("row", "content").alias("row"))
            .select("row")
        )
    return deduplicated.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return key, n_shingles, component_id, kept and `leads` (the key sorts first in its group) for each row."""
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    # Sorts keys by id with nulls last.
    sort_key = F.struct(F.isnull("key.doc_id").alias("is_anonymous"), "key")
    with temporary_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(
            _compute_sketches(texts, similarity).withColumn(
                "row_id", F.monotonically_increasing_id()
            )
        )
        nodes = store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("row_id").alias("node"),
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
                F.first("buckets").alias("buckets"),
            )
        )
        groups = _with_groups(
            nodes.drop("buckets"),
            _find_linked_components(texts, nodes, similarity, store),
        )
        # Skip singleton groups: they cover most rows, and each such row is its own representative.
        representatives = store(
            groups.groupBy("group")
            .agg(F.min("first").key.alias("leader"), F.sum("copies").alias("n_rows"))
            .filter("n_rows > 1")
        )
        digest_lookup = groups.join(
            broadcast_if_small_by_count(representatives, MAX_BROADCAST_ROWS), "group"
        ).select("digest", "leader")
        assigned = sketches.join(
            broadcast_if_small_by_count(store(digest_lookup), MAX_BROADCAST_ROWS),
            "digest",
            "left",
        )
        representative = F.coalesce("leader", "key")
        result = assigned.select(
            "key",
            "n_shingles",
            representative.doc_id.alias("component_id"),
            representative.doc_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
            (representative == F.col("key")).alias("leads"),
        )
        return materialize(result, "duplicate-groups")


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    band_bins = similarity.band_bins

    def sketch_batch(batch: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(batch, similarity.shingle_words)
        buckets = list(compute_lsh_buckets(compute_signatures(shingle_sets), band_bins))
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            buckets,
        )

    return map_text_batches(
        texts, sketch_batch, "n_shingles long, digest binary, buckets array<long>"
    )


def _find_linked_components(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilaritySettings,
    store: Materializer,
) -> DataFrame:
    """Return the connected components of the verified pairs as (node, root) rows."""
    stars = store(_build_bucket_stars(nodes))
    n_star_rows = stars.count()
    candidate_nodes = store(
        nodes.join(stars, "node", "left_semi").select("first.key", "node")
    )
    shingle_sets = store(_build_shingle_table(texts, candidate_nodes, similarity))
    bitmaps = shingle_sets.select("node", "size", "bitmap")

    def find_edges(members: DataFrame, closest_only: bool = False) -> DataFrame:
        return _verify_pairs(
            store(_find_candidate_pairs(members, bitmaps, similarity, closest_only)),
            shingle_sets,
            similarity,
        )

    def merge_components(roots: DataFrame, new_edges: DataFrame) -> DataFrame:
        stored_edges = store(new_edges)
        return (
            roots
            if stored_edges.isEmpty()
            else connected_components(roots.union(stored_edges), store)
        )

    def select_unresolved(members: DataFrame, roots: DataFrame) -> DataFrame:
        return store(
            _select_multi_group_members(
                _with_groups(members.select("hub", "node"), roots), n_star_rows
            )
        )

    star_sizes = stars.groupBy("hub").agg(
        F.count("*").alias("members"), F.lit(1).alias("probes")
    )
    star_members = stars.join(prepare_join_side(star_sizes, n_star_rows), "hub")
    roots = connected_components(
        find_edges(
            star_members.selectExpr("*", "node AS group", "node = hub AS is_probe")
        ),
        store,
    )

    unresolved = select_unresolved(stars.filter("node != hub"), roots)
    is_oversized = F.col("probes") > TILE_SIZE**2 / F.col("members")
    oversized = unresolved.filter(is_oversized)
    if not oversized.isEmpty():
        roots = merge_components(roots, find_edges(oversized, closest_only=True))
        pruned = oversized.join(
            _find_isolated_nodes(
                shingle_sets.join(oversized, "node", "left_semi"), similarity
            ),
            "node",
            "left_anti",
        )
        unresolved = select_unresolved(
            unresolved.filter(~is_oversized).unionByName(pruned), roots
        )
    return merge_components(roots, find_edges(unresolved))


def _select_multi_group_members(members: DataFrame, max_rows: int) -> DataFrame:
    """Select the members of stars that span multiple groups, as input for `_find_candidate_pairs`.

    Members outside their star's largest group are marked as probes.
    """
    multi_group_stars = (
        members.groupBy("hub", "group")
        .count()
        .groupBy("hub")
        .agg(
            F.sum("count").alias("members"),
            F.max(F.struct("count", "group")).alias("largest"),
        )
        .filter("members > largest.count")
    )
    return members.join(
        prepare_join_side(multi_group_stars, max_rows), "hub"
    ).selectExpr(
        "hub",
        "node",
        "group",
        "members",
        "members - largest.count AS probes",
        "group != largest.group AS is_probe",
    )


def _find_isolated_nodes(
    shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the nodes that have too many unique shingles to match any other node in `shingle_sets`."""
    shingles = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    unique_shingles = (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
    )
    numerator, denominator = similarity.ratio
    return (
        unique_shingles.groupBy("node", "size")
        .count()
        .filter(f"{denominator} * (size - count) < {numerator} * size")
    )


def _with_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = members.join(
        broadcast_if_small_by_count(roots, MAX_BROADCAST_ROWS), "node", "left"
    )
    return with_roots.withColumn("group", F.coalesce("root", "node")).drop("root")


def _build_bucket_stars(nodes: DataFrame) -> DataFrame:
    """Return a (hub, node) row for each member, including the hub, of every bucket with multiple nodes."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        members.join(prepare_join_side(hubs, nodes.count() * NUM_BINS // 2), "bucket")
        .select("hub", "node")
        .distinct()
    )


def _build_shingle_table(
    texts: DataFrame, candidate_nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the shingle count, parity bitmap and full shingle set of each candidate node from one of its texts.

    The shingle sets of other nodes are never stored.
    """

    def shingle_batch(batch: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(batch, similarity.shingle_words)
        return (
            list(map(len, shingle_sets)),
            list(map(parity_bitmap, shingle_sets)),
            [shingles.view(np.int64) for shingles in shingle_sets],
        )

    candidate_texts = texts.join(
        broadcast_if_small_by_count(candidate_nodes, MAX_BROADCAST_ROWS), "key"
    ).select("node", "text")
    return map_text_batches(
        candidate_texts.dropDuplicates(["node"]),
        shingle_batch,
        "size long, bitmap binary, shingles array<long>",
    )


def _find_candidate_pairs(
    members: DataFrame,
    bitmaps: DataFrame,
    similarity: SimilaritySettings,
    closest_only: bool,
) -> DataFrame:
    """Return the probe-member pairs from the same star and different groups that pass the bitmap prefilter.

    `members` has hub, node, group, is_probe and the per-star counts `probes` and `members`. Probes
    and members are each hashed into blocks of about `TILE_SIZE`, and a task processes one tile (a
    probe block against a member block) at a time. With `closest_only`, each probe is compared only
    with the first member block and paired with at most its closest member.
    """
    n_rows, n_cols = (
        F.ceil(F.col(count_col) / TILE_SIZE) for count_col in ("probes", "members")
    )
    tile_row, tile_col = (
        F.pmod(F.xxhash64("node"), n_blocks) for n_blocks in (n_rows, n_cols)
    )

    def assign_tiles(
        first_tile: Column, count: Column, stride: Column, as_probe: bool
    ) -> Column:
        return F.transform(
            F.array_repeat(first_tile, count.cast("int")),
            lambda tile, index: F.struct(
                (tile + index * stride).alias("tile"), F.lit(as_probe).alias("as_probe")
            ),
        )

    n_compared_cols = F.lit(1) if closest_only else n_cols
    member_tiles = assign_tiles(
        tile_col, F.when(tile_col < n_compared_cols, n_rows).otherwise(0), n_cols, False
    )
    probe_tiles = assign_tiles(
        tile_row * n_cols,
        F.when(F.col("is_probe"), n_compared_cols).otherwise(0),
        F.lit(1),
        True,
    )
    tile_assignments = F.inline(F.concat(member_tiles, probe_tiles))
    tiled = members.join(bitmaps, "node").select(
        "hub", "node", "group", "size", "bitmap", tile_assignments
    )
    ratio = similarity.ratio

    def prefilter(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(tile, *ratio, closest_only)

    return (
        tiled.groupBy("hub", "tile")
        .applyInArrow(prefilter, "low long, high long")
        .distinct()
    )


def _prefilter_tile(
    tile: pa.Table, numerator: int, denominator: int, closest_only: bool
) -> pa.Table:
    node, group, size, as_probe = (
        tile[name].to_numpy() for name in ("node", "group", "size", "as_probe")
    )
    bitmaps = tile["bitmap"].to_pylist()
    width = np.array([len(bitmap) for bitmap in bitmaps])
    lows, highs = [node[:0]], [node[:0]]
    for probe_width in set(width[as_probe]):
        probes = np.flatnonzero(as_probe & (width == probe_width))
        large_enough = denominator * size >= numerator * size[probes].min()
        small_enough = numerator * size <= denominator * size[probes].max()
        members = np.flatnonzero(~as_probe & large_enough & small_enough)
        if not len(members):
            continue
        common_width = min(probe_width, width[members].min())
        member_bits = fold_bitmaps(
            [bitmaps[member] for member in members], common_width
        )
        for probe, probe_bits in zip(
            probes,
            fold_bitmaps([bitmaps[probe] for probe in probes], common_width),
            strict=True,
        ):
            hamming_distance = np.bitwise_count(member_bits ^ probe_bits).sum(
                axis=1, dtype=np.int64
            )
            max_distance = (
                (denominator - numerator)
                * (size[members] + size[probe])
                // (denominator + numerator)
            )
            candidates = np.flatnonzero(
                (hamming_distance <= max_distance) & (group[members] != group[probe])
            )
            if closest_only:
                candidates = candidates[
                    np.argsort(hamming_distance[candidates] - max_distance[candidates])[
                        :1
                    ]
                ]
            candidate_nodes = node[members[candidates]]
            lows.append(np.minimum(candidate_nodes, node[probe]))
            highs.append(np.maximum(candidate_nodes, node[probe]))
    return pa.table({"low": np.concatenate(lows), "high": np.concatenate(highs)})


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Filter the materialized `pairs` to those whose exact Jaccard similarity meets the threshold."""
    n_pairs = pairs.count()
    if not n_pairs:
        return pairs
    numerator, denominator = similarity.ratio
    intersection_size = F.size(F.array_intersect("low_set", "high_set")).cast("long")
    total_size = F.size("low_set").cast("long") + F.size("high_set")
    is_match = (denominator + numerator) * intersection_size >= numerator * total_size
    return (
        _join_shingle_sets(pairs, n_pairs, shingle_sets)
        .filter(is_match)
        .select("low", "high")
    )


def _join_shingle_sets(
    pairs: DataFrame, n_pairs: int, shingle_sets: DataFrame
) -> DataFrame:
    """Join `low_set` and `high_set` onto the pairs, salting hot nodes to about `TILE_SIZE` pairs per salt.

    Adaptive query execution cannot detect this skew, because a hub's pairs are only a few bytes each
    until they are joined to its shingle set. The pairs must not be broadcast either, since the single
    task that reads the hub's set would then process all of them.
    """
    endpoints = pairs.select(F.explode(F.array("low", "high")).alias("node"))
    salt_counts = endpoints.groupBy("node").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("shares")
    )
    hot_nodes = prepare_join_side(
        salt_counts.filter("shares > 1"), 2 * n_pairs // TILE_SIZE
    )
    n_salts = F.coalesce("shares", F.lit(1))
    salted_sets = shingle_sets.join(hot_nodes, "node", "left").select(
        "node", F.explode(F.sequence(F.lit(0), n_salts - 1)), "shingles"
    )
    for side in ("low", "high"):
        salt = F.pmod(F.xxhash64("low", "high"), n_salts)
        pairs = (
            pairs.join(hot_nodes.toDF(side, "shares"), side, "left")
            .withColumn(f"{side}_share", salt)
            .drop("shares")
        )
    for side in ("low", "high"):
        pairs = pairs.join(
            salted_sets.toDF(side, f"{side}_share", f"{side}_set").hint("merge"),
            [side, f"{side}_share"],
        )
    return pairs
