"""Near-duplicate detection with SetSketch registers, without enumerating all pairs in a group.

1. Sketch every text and collapse texts with identical shingle sets into one *node*.
2. Assign nodes to LSH *buckets* by banding the registers. A node that shares no bucket has no links.
3. Assign each remaining node the most central node in its buckets as its *leader*, if their sketches suggest a
   match. Split each leader's followers into *blocks* of bounded size, and verify links within a block and to its
   leader on full shingle sets. This resolves a cluster of near duplicates of any size in linear time.
4. From buckets that are still oversized (e.g. pages sharing a template), prune nodes with too many unique shingles
   to match any other member. This step is also exact and takes linear time.
5. Compare bucket members that are still unlinked by their sketches, in tiles of bounded size. Verify the candidates
   first with parity bitmaps, which reject near misses exactly without shuffling text, and then on full shingle sets,
   one block pair at a time. Bucket size is never capped, and only this step takes quadratic time.
6. Merge the spanning forests from all comparisons into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import RaggedArray, chunk_slices
from tallyworks.llm.components import connected_components
from tallyworks.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    balanced_join,
    document_key,
    stored,
)
from tallyworks.llm.similarity import Similarity
from tallyworks.llm.tasks import CHUNK_BYTES, map_texts, rebatch_by_group
from tallyworks.operators.joins import find_hot_keys, salted_join
from tallyworks.operators.key_filter import KeyBloomFilter

_SKETCH_SCHEMA = "n_shingles long, fingerprint string, registers binary"
# When sizing blocks, a node takes one slot per this many shingles, with a minimum of one.
_SHINGLES_PER_SLOT = 512
_IS_OVERSIZED_BUCKET = "stray_parts > 1"


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

    ``kept`` is true for rows with that smallest id, including duplicates of such a row. Null texts and texts with no
    words match nothing. Null ids sort last, and rows with the same id but different texts are separate documents.
    Texts are shingled without truncation, other columns are ignored regardless of name, and empty input produces
    empty output. ``block_size`` limits how much a task compares at once and does not affect the result.
    """
    rows = _with_component_representative(docs, similarity, block_size)
    component_id = F.when(~F.col("first.unnamed"), F.col("first.key_id"))
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 512
) -> DataFrame:
    """Keep exactly one row with the smallest id, unchanged, from each :func:`find_near_duplicates` component.

    All columns are preserved regardless of name. Only rows a Bloom filter flags as possible duplicates are shuffled.
    """
    keep_flags = _with_component_representative(
        docs, similarity, block_size
    ).selectExpr(*DOCUMENT_KEY_COLUMNS, "node = first.node AS stays")
    # Exact duplicates share a key, so one row may be kept while others with that key are dropped.
    duplicate_keys = keep_flags.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.bool_or("stays").alias("one_stays"), F.bool_and("stays").alias("alone")
    )
    duplicate_keys = stored(duplicate_keys.filter("NOT alone"))
    rows = docs.select(F.struct("*").alias("document"), *document_key())
    bloom_filter = KeyBloomFilter(duplicate_keys.select(*DOCUMENT_KEY_COLUMNS))
    keys_to_drop = duplicate_keys.filter("NOT one_stays").select(*DOCUMENT_KEY_COLUMNS)
    deduplicated = (
        bloom_filter.passing(rows)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .join(keys_to_drop, DOCUMENT_KEY_COLUMNS, "left_anti")
    )
    return bloom_filter.rejected(rows).unionByName(deduplicated).select("document.*")


def _with_component_representative(
    docs: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    sketched = docs.select(
        "doc_id",
        *document_key(),
        map_texts(similarity.sketches, _SKETCH_SCHEMA).alias("sketch"),
    )
    rows = stored(
        sketched.select(
            "doc_id",
            *DOCUMENT_KEY_COLUMNS,
            "sketch.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    rows = rows.withColumn(
        "own",
        F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS, "node"),
    )

    nodes, hot_buckets = _nodes_in_shared_buckets(docs, rows, similarity)
    labelled = _link_within_blocks(
        nodes, _assign_leaders(nodes, hot_buckets, similarity), similarity, block_size
    )
    unresolved = _unresolved_memberships(
        _explode_buckets(labelled, "node", "label", "block"), hot_buckets, block_size
    )
    if not unresolved.filter(_IS_OVERSIZED_BUCKET).isEmpty():
        unresolved = _unresolved_memberships(
            _prune_memberships(unresolved, nodes, hot_buckets, similarity),
            hot_buckets,
            block_size,
        )
    candidates = _meetings(unresolved, nodes, labelled, similarity)
    candidate_texts = candidates.join(nodes.select("node", "text"), "node")
    cross_block_edges = _verify_links(
        candidate_texts, ["low", "high"], ["label"], similarity
    ).selectExpr("label AS a", "root AS b")
    # A leader may itself follow another leader, or be linked to a node in its own block.
    leaders = labelled.filter("node != label").join(
        labelled.selectExpr("label AS node").distinct(), "node"
    )
    components = connected_components(
        cross_block_edges.union(leaders.select("node", "label"))
    ).toDF("label", "component")

    members = balanced_join(
        labelled.select("node", "label", "fingerprint", "own"),
        components,
        "label",
        ["node"],
        "left",
    )
    members = stored(members.withColumn("component", F.coalesce("component", "label")))
    component_reps = members.groupBy("component").agg(F.min("own").alias("own"))
    member_reps = balanced_join(
        members.drop("own"), component_reps, "component", ["node"]
    ).select("fingerprint", "own")
    representatives = (
        rows.select("fingerprint", "own")
        .union(member_reps)
        .groupBy("fingerprint")
        .agg(F.min("own").alias("first"))
    )
    result = balanced_join(
        rows.drop("registers"), representatives, "fingerprint", ["node"], "left"
    )
    return result.withColumn("first", F.coalesce("first", "own"))


def _nodes_in_shared_buckets(
    docs: DataFrame, rows: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame | None]:
    """Return the candidate nodes (with text, shared ``buckets`` and ``centrality``) and the hot bucket keys."""
    first_row = F.min(F.struct("own", "n_shingles", "registers")).alias("set")
    distinct_sets = rows.filter("n_shingles > 0").groupBy("fingerprint").agg(first_row)
    bucket_keys = map_texts(similarity.buckets, "array<long>", "set.registers").alias(
        "buckets"
    )
    distinct_sets = stored(
        distinct_sets.select("set.own.node", "fingerprint", "set.*", bucket_keys)
    )

    memberships = _explode_buckets(distinct_sets, "node")
    hot_buckets = find_hot_keys(memberships, "bucket")
    bucket_sizes = memberships.groupBy("bucket").count().filter("count > 1")
    shared = salted_join(
        memberships, bucket_sizes, "bucket", ["node"], hot_buckets, "inner"
    )
    node_buckets = shared.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    nodes = stored(
        distinct_sets.drop("buckets")
        .join(node_buckets, "node")
        .select("*", *(f"own.{name}" for name in DOCUMENT_KEY_COLUMNS))
    )
    texts = (
        KeyBloomFilter(nodes.select(*DOCUMENT_KEY_COLUMNS))
        .passing(docs.select(*document_key(), "text"))
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
    )
    return (
        stored(nodes.join(texts, DOCUMENT_KEY_COLUMNS).drop(*DOCUMENT_KEY_COLUMNS)),
        hot_buckets,
    )


def _assign_leaders(
    nodes: DataFrame, hot_buckets: DataFrame | None, similarity: Similarity
) -> DataFrame:
    """Assign each node a ``leader``: the most central node in its buckets if they may match, otherwise itself."""

    def is_candidate_pair(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        sketches = similarity.unpack(left), similarity.unpack(right)
        return pa.array(
            similarity.plausible(*sketches, left_size.to_numpy(), right_size.to_numpy())
        )

    ranked = _explode_buckets(nodes, F.struct("centrality", "node").alias("rank"))
    bucket_leaders = ranked.groupBy("bucket").agg(F.max("rank").alias("top"))
    candidates = salted_join(
        _explode_buckets(nodes, "node"),
        bucket_leaders,
        "bucket",
        ["node"],
        hot_buckets,
        "inner",
    )
    sketches = nodes.select("node", "registers", "n_shingles")
    best_candidates = stored(
        sketches.join(
            candidates.groupBy("node").agg(F.max("top")["node"].alias("top")), "node"
        )
    )
    pairs = balanced_join(
        best_candidates,
        sketches.toDF("top", "top_registers", "top_shingles"),
        "top",
        ["node"],
    )
    may_match = F.arrow_udf(is_candidate_pair, "boolean")(
        "registers", "top_registers", "n_shingles", "top_shingles"
    )
    leader = F.when(may_match, F.col("top")).otherwise(F.col("node")).alias("leader")
    return stored(
        pairs.select(
            "node",
            leader,
            F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places"),
        )
    )


def _link_within_blocks(
    nodes: DataFrame, leaders: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return nodes without text, each with its ``block`` and ``label`` (its leader, if connected within the block)."""
    clusters = leaders.groupBy("leader").agg(
        F.ceil(F.sum("places") / block_size).alias("parts"),
        F.expr("any(node = leader)").alias("leads_itself"),
    )
    followers = balanced_join(leaders, clusters, "leader", ["node"]).withColumn(
        "part", _part("node", "parts")
    )
    leader_per_part = clusters.withColumns(
        {"node": F.col("leader"), "part": F.expr("explode(sequence(0, parts - 1))")}
    )
    leader_replicas = leader_per_part.filter(
        ~F.col("leads_itself") | (F.col("part") != _part("node", "parts"))
    )
    block_columns = [
        "node",
        F.xxhash64("leader", "part").alias("block"),
        F.expr("node != leader").alias("follows"),
    ]
    assignments = followers.select(*block_columns, F.lit(False).alias("guest")).union(
        leader_replicas.select(*block_columns, F.lit(True))
    )
    members = nodes.join(assignments, "node").withColumn("label", F.col("node"))
    verified = _verify_links(
        members, ["block"], ["follows", "label"], similarity
    ).filter("NOT guest")
    return stored(
        verified.drop("label", "guest", "follows", "centrality").withColumnRenamed(
            "root", "label"
        )
    )


def _unresolved_memberships(
    memberships: DataFrame, hot_buckets: DataFrame | None, block_size: int
) -> DataFrame:
    """Return the memberships of buckets that span multiple labels and blocks.

    Nodes without the bucket's most frequent label (``commonest``) are split into ``stray_parts`` block-sized
    partitions, and the remaining nodes into ``other_parts``.
    """
    by_label = memberships.groupBy("bucket", "label")
    by_label = by_label.agg(
        F.count("*").alias("n"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = by_label.groupBy("bucket").agg(
        F.max(F.struct("n", "label"))["label"].alias("commonest"),
        F.ceil((F.sum("n") - F.max("n")) / block_size).alias("stray_parts"),
        F.ceil(F.max("n") / block_size).alias("other_parts"),
        (F.min("low") != F.max("high")).alias("spans_blocks"),
    )
    unresolved = buckets.filter("stray_parts > 0 AND spans_blocks")
    return stored(
        salted_join(memberships, unresolved, "bucket", ["node"], hot_buckets, "inner")
    )


def _prune_memberships(
    memberships: DataFrame,
    nodes: DataFrame,
    hot_buckets: DataFrame | None,
    similarity: Similarity,
) -> DataFrame:
    """Drop memberships in oversized buckets that cannot reach the similarity threshold.

    A shingle unique to one node across those buckets is in no intersection, but is in every union with that node.
    """

    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingles(texts)
        return shingle_sets.with_values(shingle_sets.values.view(np.int64)).to_arrow()

    oversized = memberships.filter(_IS_OVERSIZED_BUCKET)
    columns = ["bucket", "node", "label", "block"]
    texts = nodes.join(oversized.select("node").distinct(), "node")
    shingles = texts.select(
        "node",
        "n_shingles",
        F.explode(map_texts(to_shingle_lists, "array<long>")).alias("shingle"),
    )
    node_aggs = [F.min(name).alias(name) for name in ("node", "n_shingles")]
    unique_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), *node_aggs)
        .filter("holders = 1")
    )
    unique_shingles = unique_shingles.groupBy("node", "n_shingles").agg(
        F.count("*").alias("private")
    )
    oversized = stored(oversized.join(unique_shingles, "node", "left"))
    min_unique_counts = oversized.groupBy("bucket").agg(
        F.min(F.coalesce("private", F.lit(0))).alias("least")
    )
    candidates = salted_join(
        oversized, min_unique_counts, "bucket", ["node"], hot_buckets, "inner"
    ).filter(
        f"private IS NULL OR 100 * (n_shingles - private) >= {similarity.percent} * (n_shingles + least)"
    )
    return (
        memberships.filter(f"NOT {_IS_OVERSIZED_BUCKET}")
        .select(columns)
        .union(candidates.select(columns))
    )


def _meetings(
    members: DataFrame, nodes: DataFrame, settled: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate nodes to compare on full shingle sets for each block pair (``low``, ``high``).

    In a bucket, each minority-label partition is compared with itself and every later partition, one tile per pair.
    """
    minority_part = F.when(
        F.col("label") != F.col("commonest"), _part("node", "stray_parts")
    )
    members = members.withColumn(
        "part",
        minority_part.otherwise(F.col("stray_parts") + _part("node", "other_parts")),
    )
    paired_part = F.expr(
        "explode(sequence(0, stray_parts + if(part < stray_parts, other_parts, 0) - 1))"
    )
    parities = map_texts(similarity.parities, "binary").alias("parities")
    sketches = nodes.select("node", "n_shingles", "registers", parities)
    tile_members = members.join(sketches, "node").withColumn("met", paired_part)
    tile_exprs = [
        "xxhash64(bucket, least(part, met), greatest(part, met)) AS tile",
        "int(sign(part - met)) AS side",
    ]

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, ["tile"]):
            side = RaggedArray(rows["side"].to_numpy(), offsets)
            end = offsets[1:][side.rows()]
            right_side_start = end - side.keep(side.values > 0).lengths[side.rows()]
            start = np.choose(
                side.values + 1, [right_side_start, np.arange(len(rows)) + 1, end]
            )
            row, other_block = similarity.plausible_pairs(rows, start, end - start)
            row_block = rows["block"].to_numpy()[row]
            block_pairs = {
                "low": np.minimum(row_block, other_block),
                "high": np.maximum(row_block, other_block),
            }
            candidate_table = pa.table(block_pairs | {"node": rows["node"].take(row)})
            yield from candidate_table.group_by(
                list(block_pairs), use_threads=False
            ).aggregate([("node", "distinct")]).to_batches()

    tile_members = tile_members.selectExpr(
        *sketches.columns, "label", "block", *tile_exprs
    )
    tiles = tile_members.repartition("tile").sortWithinPartitions("tile", "side")
    candidate_lists = tiles.mapInArrow(
        compare_sketches, "low long, high long, node_distinct array<long>"
    )
    # Each list only holds nodes from two blocks, so the collected arrays do not grow with the input.
    merged = candidate_lists.groupBy("low", "high").agg(
        F.flatten(F.collect_list("node_distinct")).alias("nodes")
    )
    candidates = stored(
        merged.select("low", "high", F.explode(F.array_distinct("nodes")).alias("node"))
    )
    return candidates.join(settled.select("node", "label"), "node")


def _verify_links(
    members: DataFrame, group: list[str], order: list[str], similarity: Similarity
) -> DataFrame:
    """Replace ``text`` with ``root``, the ``label`` of the first row in the group reachable through verified links."""

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, group):
            root = np.arange(len(rows))
            groups = RaggedArray(np.arange(len(rows)), offsets)
            groups = groups.take(np.flatnonzero(groups.lengths > 1))
            texts = rows["text"].combine_chunks()
            text_bytes = groups.with_values(
                pc.binary_length(texts).to_numpy()[groups.values]
            ).reduce(dtype=np.int64)
            for chunk in chunk_slices(text_bytes, CHUNK_BYTES):
                chunk_groups = groups.take(np.arange(chunk.start, chunk.stop))
                shingle_sets = similarity.shingles(texts.take(chunk_groups.values))
                for start, end in zip(chunk_groups.offsets, chunk_groups.offsets[1:]):
                    row_indices = chunk_groups.values[start:end]
                    root[row_indices] = row_indices[
                        similarity.first_linked(
                            shingle_sets.take(np.arange(start, end))
                        )
                    ]
            yield from rows.drop_columns("text").append_column(
                "root", rows["label"].take(root)
            ).to_batches()

    schema = members.drop("text").withColumn("root", F.lit(None).cast("long")).schema
    return (
        members.repartition(*group)
        .sortWithinPartitions(*group, *order)
        .mapInArrow(assign_roots, schema)
    )


def _explode_buckets(nodes: DataFrame, *columns: Column | str) -> DataFrame:
    return nodes.select(*columns, F.explode("buckets").alias("bucket"))


def _part(node: str, n_parts_column: str) -> Column:
    return F.pmod(F.xxhash64(node), F.col(n_parts_column))
