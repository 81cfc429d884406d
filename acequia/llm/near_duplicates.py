"""Near-duplicate clustering using MinHash LSH with tensored banding.

Each pair of a text's half-keys forms the key of one hash table, so the number of tables is quadratic in
the number of minhashes computed (Andoni and Indyk, 2006; Christiani, 2019). Texts in the same bucket are
candidates, and every edge is verified on the full shingle sets. Buckets are never truncated or expanded
into all pairs:

1. Identical texts are collapsed into one node, identified by their smallest id.
2. Each bucket member is compared with the bucket's leader, its smallest node. This resolves every bucket
   whose members end up in a single connected component.
3. Members of the remaining buckets are joined in tiles of bounded size, across components only. A sketch
   filter with no false negatives selects the few pairs whose texts are then compared.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.llm.batches import map_text_batches, compute_text_metrics
from acequia.llm.components import connected_components
from acequia.llm.corpus import select_texts
from acequia.llm.shingles import SimilarityConfig
from acequia.llm.spread import broadcast_keys_if_small, salted_join
from acequia.sources.storage import materialize


def group_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 256,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and the row with that id is `kept`. Texts
    without words (null, empty or blank) never match. Rows with the same id belong to the same component.
    Rows with a null id never match, have a null component and are kept.
    """
    hashed = select_texts(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    signatures = compute_text_metrics(
        hashed,
        lambda: resemblance.signatures,
        "n_shingles bigint, halves array<bigint>",
    )
    rows = materialize(
        signatures.withColumn("row", F.monotonically_increasing_id()), "signatures"
    )

    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    text_aggs = (
        F.first(name).alias(name) for name in ("text_hash", "n_shingles", "halves")
    )
    nodes = materialize(
        rows.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *text_aggs),
        "nodes",
    )
    roots = _find_components(
        docs, _filter_shared_half_keys(nodes.drop("digest")), resemblance, tile_rows
    )

    digest_roots = nodes.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    component_id = F.when(is_eligible, F.col("root")).otherwise(F.col("doc_id"))
    return salted_join(
        rows.drop("halves"), digest_roots, ["digest"], "row", "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, resemblance: SimilarityConfig, tile_rows: int
) -> DataFrame:
    leader_pairs = materialize(_link_to_bucket_leaders(nodes), "followers")
    candidates = leader_pairs.select(F.explode(F.array("node", "other")).alias("node"))
    fetched = (
        select_texts(docs)
        .withColumnRenamed("doc_id", "node")
        .join(broadcast_keys_if_small(candidates), "node", "semi")
    )
    texts = materialize(fetched.distinct(), "candidate-texts")
    roots = connected_components(_confirmed(leader_pairs, texts, resemblance))

    unresolved = materialize(_find_unresolved_nodes(leader_pairs, roots), "unsettled")
    sketches = compute_text_metrics(
        texts.join(unresolved, "node"),
        lambda: resemblance.sketches,
        "sketch array<bigint>",
    )
    members = materialize(
        sketches.join(nodes, ["node", "text_hash"]).drop("text_hash"), "sketches"
    )
    pairs = materialize(
        _find_cross_component_pairs(members, resemblance.percent, tile_rows), "pairs"
    )
    cross_edges = _confirmed(pairs, texts, resemblance)
    return (
        connected_components(cross_edges.union(roots)) if cross_edges.count() else roots
    )


def _filter_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Drop half-keys unique to one node, then drop nodes that cannot share a bucket. This prunes most nodes."""
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    key_counts = half_keys.groupBy("half").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_keys = (
        key_counts.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.collect_list("half").alias("lone"))
    )
    shared_keys = F.coalesce(F.array_except("halves", "lone"), "halves")
    pruned = (
        nodes.join(unique_keys, "node", "left")
        .withColumn("halves", shared_keys)
        .drop("lone")
    )
    return materialize(pruned.filter(F.size("halves") > 1), "shared-halves")


def _link_to_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each `node` with the leader (`other`) of each of its buckets, excluding self-pairs."""
    first_keys = nodes.select(
        "node", "halves", F.posexplode("halves").alias("place", "first")
    )
    remaining_keys = F.slice("halves", F.col("place") + 2, F.size("halves"))
    key_pairs = first_keys.select(
        "node", "first", F.explode(remaining_keys).alias("second")
    )
    members = key_pairs.select("node", F.xxhash64("first", "second").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("other"), F.count("*").alias("members")
    )
    with_leaders = salted_join(
        members,
        buckets.filter(F.col("members") > 1).drop("members"),
        ["bucket"],
        "node",
    )
    return (
        with_leaders.filter(F.col("node") != F.col("other"))
        .select("node", "other")
        .distinct()
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose full shingle sets meet the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["text"], batch["other_text"])
            is_similar = [
                resemblance.links(left.as_py(), right.as_py())
                for left, right in text_pairs
            ]
            yield batch.select(["node", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    encoded = texts.select("node", F.col("text").cast("binary"))
    with_texts = salted_join(
        pairs, encoded.toDF("other", "other_text"), ["other"], "node"
    ).join(encoded, "node")
    return materialize(
        map_text_batches(with_texts, verify_pairs, "node bigint, other bigint"), "links"
    )


def _find_unresolved_nodes(leader_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node` and `root` for nodes that share a leader with a node in another component."""
    with_roots = leader_pairs.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unresolved_leaders = (
        with_roots.groupBy("other")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
    )
    return (
        salted_join(with_roots, unresolved_leaders, ["other"], "node")
        .select("node", "root")
        .distinct()
    )


def _find_cross_component_pairs(
    members: DataFrame, threshold_pct: int, tile_rows: int
) -> DataFrame:
    """Return candidate pairs from different components that pass the sketch filter.

    All hash tables with the same first half-key are searched as one group. The largest component in a group
    is never compared with itself, so the cost of a huge cluster depends on the number of nodes outside it.
    """
    exploded = members.withColumn("half", F.explode("halves"))
    component_counts = exploded.groupBy("half", "root").count()
    groups = component_counts.groupBy("half").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "root")).alias("main")
    )
    tile_grids = groups.filter(F.col("size") > F.col("main.count")).select(
        "half",
        F.col("main.root").alias("main_root"),
        F.ceil(F.col("size") / tile_rows).alias("columns"),
        F.ceil((F.col("size") - F.col("main.count")) / tile_rows).alias("rows"),
    )
    with_grids = salted_join(exploded, tile_grids, ["half"], "node").withColumn(
        "in_main", F.col("root") == F.col("main_root")
    )
    left = _replicate_to_tiles(
        with_grids.filter(~F.col("in_main")), own="rows", every="columns"
    ).alias("ours")
    right = _replicate_to_tiles(with_grids, own="columns", every="rows").alias("theirs")
    joined = left.join(right, ["half", "rows", "columns"]).filter(
        _candidate_pair_condition(threshold_pct)
    )
    return joined.select(
        F.col("theirs.node").alias("node"), F.col("ours.node").alias("other")
    )


def _replicate_to_tiles(nodes: DataFrame, own: str, every: str) -> DataFrame:
    """Hash-partition nodes along the `own` axis of their group's tile grid and replicate them along the `every` axis."""
    partitioned = nodes.withColumn(own, F.pmod(F.xxhash64("node"), F.col(own)))
    return partitioned.withColumn(
        every, F.explode(F.sequence(F.lit(0), F.col(every) - 1))
    )


def _candidate_pair_condition(threshold_pct: int) -> Column:
    """Build the filter for node pairs in a tile. A pair matches only once, in the group of its first shared half-key."""
    is_cross_component = F.col("theirs.in_main") | (
        F.col("ours.root") < F.col("theirs.root")
    )
    shared_keys = F.array_intersect("ours.halves", "theirs.halves")
    is_candidate = (F.get(shared_keys, 0) == F.col("half")) & (F.size(shared_keys) > 1)
    bit_diffs = F.zip_with(
        "ours.sketch",
        "theirs.sketch",
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    hamming_distance = F.aggregate(bit_diffs, F.lit(0), lambda acc, x: acc + x)
    is_close = hamming_distance * (100 + threshold_pct) <= (100 - threshold_pct) * (
        F.col("ours.n_shingles") + F.col("theirs.n_shingles")
    )
    return is_cross_component & is_candidate & is_close
