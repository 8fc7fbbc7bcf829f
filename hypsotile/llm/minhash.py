"""MinHash near-duplicate detection using bottom-k sketches from a single hash function.

1. Deduplicate texts with identical shingle sets into one node.
2. Build an inverted index over the sketch values to find candidates. Prefix filtering indexes each
   node under only its rarest values, just enough to share a posting list with every match. This
   way, boilerplate shared by millions of different documents produces no posting list.
3. Partition candidates into cells of bounded size. Within each cell, `SketchIndex` counts overlaps,
   estimates similarity from the union sketch, and verifies edges against the full sets.

Posting lists are never expanded into pairs. The first pass groups each node with its pivot, its
most representative candidate, which resolves a large cluster of near duplicates in linear time.
The second pass exhaustively searches lists that still span several components, by pairs of blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.llm.batches import to_list_array, make_arrow_udf, counts_to_offsets
from hypsotile.llm.bottom_k import Similarity, SketchIndex
from hypsotile.llm.components import find_connected_components
from hypsotile.llm.joins import (
    document_key,
    filter_groups_having,
    split_by_bloom_filter,
    has_multiple_values,
    with_group_aggregates,
)
from hypsotile.llm.shingles import shingle_set
from hypsotile.operators.skew import salted_join
from hypsotile.operators.tasks import Columns, Output, Record, map_groups
from hypsotile.sources.parquet import materialize_as_table

# Approximate number of shingles per block. Each cell contains one or two blocks.
BLOCK_SHINGLES = 1 << 19

# Minimum weight of a node, which limits a block to about 1,000 nodes.
_MIN_WEIGHT = 512


def group_similar(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row with only ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ID in the component) and ``kept`` (whether that is the row's own ID).

    A text with fewer words than the shingle size forms a single shingle. Null and blank texts have
    no shingles and never match. Duplicate rows get identical results, and empty input returns no
    rows. Rows with a null ID are also matched; ``component_id`` is null only if every ID in the
    component is null. Shingles are compared by 64-bit hash. A very long text uses about 30 bytes of
    memory per word, or 60 while being compared with a near duplicate.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select(document_key().alias("doc"), text_bytes)
    sketches = materialize_as_table(_compute_sketches(texts, similarity))
    nodes = materialize_as_table(_deduplicate_sets(sketches))
    roots = _ComponentFinder(nodes, texts, similarity).roots()

    components = _with_component(nodes.select("node", "digest", "doc.doc_id"), roots)
    min_ids = with_group_aggregates(
        components, "component", "node", F.min("doc_id").alias("smallest")
    )
    joined = salted_join(
        sketches, min_ids.select("digest", "smallest"), ["digest"], "doc", "left"
    )
    component_id = F.coalesce("smallest", "doc.doc_id")
    return joined.select(
        "doc.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc.doc_id")).alias("kept"),
    )


class _ComponentFinder:
    """Find connected components, loading text only for nodes that have candidate matches."""

    def __init__(
        self, nodes: DataFrame, texts: DataFrame, similarity: Similarity
    ) -> None:
        self._nodes = nodes
        self._texts = texts
        self._similarity = similarity

    def roots(self) -> DataFrame:
        """Return the ``root`` of each ``node`` that is connected to a node with a smaller ID."""
        members = materialize_as_table(_assign_pivots(_postings(self._nodes)))
        roots = find_connected_components(self._links_in(_assign_pivot_cells(members)))
        unresolved = materialize_as_table(
            _find_unresolved_nodes(_with_component(members, roots))
        )
        if unresolved.isEmpty():
            return roots
        return find_connected_components(
            self._links_in(_assign_block_pair_cells(unresolved)).union(roots)
        )

    def _links_in(self, cells: DataFrame) -> DataFrame:
        """Return edges between the components of similar nodes in each ``cell``.

        Nodes flagged as ``central`` are processed first.
        """
        similarity = self._similarity

        def find_edges(records: Iterator[Record]) -> Output:
            members = [
                (r.component, shingle_set(r.text, similarity.shingle_words))
                for r in records
            ]
            components, shingle_sets = zip(*members)
            if len(set(components)) > 1:
                merged = SketchIndex(shingle_sets, similarity).connect(
                    np.array(components)
                )
                child, parent = np.stack((components, merged))[:, merged != components]
                yield Columns(child=child, parent=parent)

        assignments = materialize_as_table(
            cells.join(self._nodes.select("node", "doc").hint("merge"), "node")
        )
        candidate_texts, _ = split_by_bloom_filter(
            self._texts, "doc", assignments, "doc"
        )
        cell_texts = candidate_texts.dropDuplicates(["doc"]).join(
            assignments.hint("merge"), "doc"
        )
        members = cell_texts.select("cell", "central", "component", "text")
        order = [F.desc("central")]
        return map_groups(
            members, ["cell"], find_edges, "child bigint, parent bigint", order
        )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each shingle set's size, 128-bit digest, sketch and minimum overlap for a match."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            shingle_set(text, similarity.shingle_words) for text in batch.to_pylist()
        ]
        set_sizes = np.array([len(hashes) for hashes in shingle_sets])
        digests = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
        sketch_sizes = np.minimum(set_sizes, similarity.sketch_size)
        values = np.concatenate(
            [hashes[: similarity.sketch_size] for hashes in shingle_sets]
        )
        fields = (
            set_sizes,
            digests,
            to_list_array(values, counts_to_offsets(sketch_sizes)),
            similarity.needed(sketch_sizes),
        )
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "digest", "sketch", "needed"]
        )

    return_type = "struct<n_shingles: bigint, digest: binary, sketch: array<bigint>, needed: bigint>"
    summary = make_arrow_udf(texts.sparkSession, sketch_batch, return_type)("text")
    return texts.select("doc", summary.alias("summary")).select("doc", "summary.*")


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Assign a ``node`` ID to each distinct non-empty set, keeping its smallest document key."""
    set_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "sketch", "needed")
    )
    distinct = (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"), *set_aggs)
    )
    return distinct.withColumn("node", F.monotonically_increasing_id())


def _postings(nodes: DataFrame) -> DataFrame:
    """Return each node's index keys (``values``) and the number of values unique to it (``lone``).

    Uses prefix filtering: two sketches that share n values still share at least one after each
    drops its n - 1 most frequent values. Values unique to one sketch need no posting list, so most
    nodes are not indexed at all.
    """
    weight = F.least(
        F.greatest("n_shingles", F.lit(_MIN_WEIGHT)), F.lit(BLOCK_SHINGLES)
    )
    size_cols = {"weight": weight, "retained": F.size("sketch")}
    entries = nodes.withColumns(size_cols).select(
        "node", "needed", *size_cols, F.explode("sketch").alias("value")
    )
    node_count = F.count("*")
    shared = filter_groups_having(
        entries, "value", "node", node_count > 1, node_count.alias("holders")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "value")))["value"]
    ranked = shared.groupBy("node", "needed", *size_cols).agg(
        by_frequency.alias("shared")
    )
    prefixes = ranked.filter("size(shared) >= needed").selectExpr(
        "node",
        "weight",
        "retained - size(shared) as lone",
        "slice(shared, 1, int(size(shared) - needed + 1)) as values",
    )
    return materialize_as_table(prefixes)


def _assign_pivots(postings: DataFrame) -> DataFrame:
    """Assign each node a pivot (``home``) and a cell.

    The pivot is the member of the node's posting lists with the fewest unshared values.
    """
    pivot = F.min(F.struct("lone", "node")).alias("leader")
    entries = with_group_aggregates(
        _explode_values(postings), "value", "node", pivot, F.count("*").alias("listed")
    )
    members = (
        entries.filter("listed > 1")
        .groupBy("node", "weight")
        .agg(
            F.min("leader")["node"].alias("home"),
            F.collect_list("value").alias("values"),
        )
    )
    return _assign_blocks(members, "home").withColumn(
        "cell", F.xxhash64("home", "block")
    )


def _assign_pivot_cells(members: DataFrame) -> DataFrame:
    """Assign each node to its cell and replicate each pivot to all of its nodes' cells."""
    assignments = members.select(
        "cell", "home", F.explode(F.array("node", "home")).alias("node")
    )
    derived_cols = "node as component", "node = home as central"
    return assignments.distinct().selectExpr("cell", "node", *derived_cols)


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return nodes in posting lists that may contain a pair not yet connected or compared."""
    is_unresolved = has_multiple_values("component") & has_multiple_values("cell")
    entries = filter_groups_having(
        _explode_values(members), "value", "node", is_unresolved
    )
    by_node = entries.groupBy("node", "weight", "home", "component")
    return by_node.agg(F.collect_list("value").alias("values"))


def _assign_block_pair_cells(unresolved: DataFrame) -> DataFrame:
    """Assign each node to one cell per block that may contain a candidate from another component.

    Each large component forms its own group (``party``), whose blocks need not be compared with
    each other. All other nodes are grouped by pivot, since they tend to share posting lists.
    """
    is_large = (F.sum("weight") > BLOCK_SHINGLES).alias("central")
    flagged = with_group_aggregates(unresolved, "component", "node", is_large)
    group_key = F.when(F.col("central"), F.bitwise_not("component")).otherwise(
        F.col("home")
    )
    entries = _explode_values(
        materialize_as_table(
            _assign_blocks(flagged.withColumn("party", group_key), "party")
        )
    )

    sole_component = F.when(
        ~has_multiple_values("component"), F.min("component")
    ).alias("sole_component")
    groups_by_value = entries.groupBy(
        "value", F.struct("party", "blocks").alias("other")
    ).agg(sole_component)
    block_pairs = (
        salted_join(entries, groups_by_value, ["value"], "node")
        .filter("sole_component is distinct from component")
        .select("node", "component", "central", "party", "block", "other")
        .distinct()
        .withColumn("other_block", F.expr("explode(sequence(0L, other.blocks - 1))"))
    )
    block_ids = F.xxhash64("party", "block"), F.xxhash64("other.party", "other_block")
    cell = F.xxhash64(F.least(*block_ids), F.greatest(*block_ids)).alias("cell")
    return block_pairs.select(cell, "node", "component", "central")


def _assign_blocks(members: DataFrame, key: str) -> DataFrame:
    """Hash-partition each key's nodes into a number of ``blocks`` based on their total weight."""
    num_blocks = F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
    with_counts = with_group_aggregates(members, key, "node", num_blocks)
    return with_counts.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _explode_values(members: DataFrame) -> DataFrame:
    return members.withColumn("value", F.explode("values")).drop("values")
