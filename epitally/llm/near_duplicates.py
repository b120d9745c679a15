"""Near-duplicate detection using bottom-k sketches, verified against the full shingle sets.

1. Sketch every text, and filter out texts that share too few sketch values to have a match.
2. Collapse texts with identical shingle sets into a single *node*.
3. Apply prefix filtering: index each node under enough of its rarest sketch values that it shares
   a posting list with every near duplicate. This keeps common passages from creating hot keys.
4. Pick a representative node for each posting list. Lists with the same representative form a
   *candidate cluster* (the ``circle`` column).
5. Compare one *tile* of a cluster's nodes per task: first by overlap, then by the union sketch
   estimate, then by exact similarity. A task emits at most one edge per node rather than all pairs.

A cluster too large for one tile is hash-partitioned twice with different salts, which connects
large groups of near duplicates in linear time. Counts on the full sets then prune texts that only
share a template, also in linear time. Nodes still outside the cluster's largest group are compared
with all the others, block by block, so that no match is missed.
"""

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from epitally.llm.arrays import iter_bytes
from epitally.llm.frames import (
    Materializer,
    scratch_tables,
    unique_column_name,
    with_match,
)
from epitally.llm.sketches import Similarity
from epitally.operators.graphs import connected_components
from epitally.operators.lookups import join_lookup, with_group_aggregates
from epitally.workspace import materialize

_BLOCK_SHINGLES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_nodes: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is the one kept. Null texts and texts with no words match nothing. Rows that share an
    id are evaluated on their own texts, and duplicate rows get identical results. Non-null ids take
    precedence; if a component has none, its id is null and its rows count as kept. Other columns
    are ignored. A task compares at most about twice ``block_nodes`` texts, fewer if they are long.
    """
    return _group_rows(docs, similarity, block_nodes).drop("group")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Ties caused by duplicate rows or null ids are broken by a row hash. Rows with no words are
    always kept.
    """
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    grouped = _group_rows(docs, similarity).filter(isnotnull("group"))
    ties = grouped.filter("kept").groupBy("group").count().filter(col("count") > 1)
    duplicates = join_lookup(grouped, materialize(ties), ["group"], "left")
    duplicates = duplicates.filter(~col("kept") | isnotnull("count"))
    decisions = materialize(duplicates.select(*join_keys, "kept", "group").distinct())

    match_col = unique_column_name(docs, "verdict")
    joined = with_match(docs, match_col, decisions, join_keys)
    unmatched = joined.filter(isnull(match_col)).drop(match_col)
    if decisions.filter("kept").isEmpty():
        return unmatched
    row = struct("*").dropFields(match_col).alias("row")
    tiebreaker = xxhash64(to_json("row"))
    tied = joined.filter(col(match_col)["kept"]).select(
        col(match_col)["group"].alias("group"), row
    )
    deduplicated = tied.groupBy("group").agg(min_by("row", tiebreaker).alias("row"))
    return unmatched.union(deduplicated.select("row.*"))


def _group_rows(
    docs: DataFrame, similarity: Similarity, block_nodes: int = 128
) -> DataFrame:
    """Assign rows to components, with a run-specific ``group`` id that is null for most singletons."""
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketched = _with_shingles(texts, similarity, similarity.sketch_size)
        sketches = store(sketched.withColumn("row", monotonically_increasing_id()))
        nodes = store(_candidate_nodes(sketches, similarity))
        members = store(
            _candidate_cluster_members(nodes, similarity, block_nodes, store)
        )
        sets = store(_full_shingle_sets(texts, nodes, members, similarity, store))

        groups = connected_components(
            _links(_assign_initial_tiles(members), sets, similarity)
        )
        large_clusters = members.filter(col("n_blocks") > 1)
        if not large_clusters.isEmpty():
            candidates = store(
                _with_group(
                    _prune_candidates(large_clusters, sets, similarity, store), groups
                )
            )
            edges = store(_links(_remaining_tiles(candidates, store), sets, similarity))
            if not edges.isEmpty():
                groups = connected_components(edges.union(groups))

        components = with_group_aggregates(
            _with_group(nodes, groups),
            ["group"],
            ["node"],
            first_id=(F.min, col("doc_id")),
        )
        components = store(components.select("digest", "group", "first_id"))
        rows = sketches.select("doc_id", "text_hash", "n_shingles", "digest")
        component_id = coalesce("first_id", "doc_id")
        return materialize(
            join_lookup(rows, components, ["digest"], "left").select(
                "doc_id",
                "text_hash",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
                "group",
            )
        )


def _with_shingles(
    texts: DataFrame, similarity: Similarity, n_values: int | None
) -> DataFrame:
    """Replace ``text`` with its shingle set's size, 128-bit digest and first ``n_values`` values."""

    @arrow_udf("n_shingles long, digest binary, values array<long>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        sizes, digests, values = [], [], []
        for shingles in map(similarity.shingles, iter_bytes(batch)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            values.append(shingles[:n_values].copy())
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(values, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "values"])

    other_cols = texts.drop("text").columns
    return texts.withColumn("set", compute_shingles("text")).select(
        *other_cols, "set.*"
    )


def _max_missing_values(similarity: Similarity) -> Column:
    """Return the maximum number of sketch values that a near duplicate's sketch can lack."""
    small_set_overlap = ceil(col("n_shingles") * similarity.percent / 100)
    min_overlap = greatest(
        least(small_set_overlap, lit(similarity.least_overlap)), lit(1)
    )
    return least("n_shingles", lit(similarity.sketch_size)) - min_overlap


def _with_unique_value_count(rows: DataFrame, key: str) -> DataFrame:
    """Add ``n_own``, the number of a row's ``values`` that appear in no other row."""
    postings = rows.select(key, explode("values").alias("value"))
    value_counts = postings.groupBy("value").agg(
        count("*").alias("length"), F.min(key).alias(key)
    )
    unique_counts = (
        value_counts.filter(col("length") == 1)
        .groupBy(key)
        .agg(count("*").alias("n_own"))
    )
    return rows.join(unique_counts, key, "left").fillna(0, "n_own")


def _candidate_nodes(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per distinct shingle set that may have a duplicate, with its first document."""
    first_doc = struct(
        isnull("doc_id"), "doc_id", "text_hash", "n_shingles", "n_own", "values"
    )
    return (
        _with_unique_value_count(sketches, "row")
        .filter(col("n_own") <= _max_missing_values(similarity))
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.min(first_doc).alias("first"))
        .select("node", "digest", "first.*")
        .select(
            "node", "digest", "doc_id", "text_hash", "n_shingles", "n_own", "values"
        )
    )


def _candidate_cluster_members(
    nodes: DataFrame, similarity: Similarity, block_nodes: int, store: Materializer
) -> DataFrame:
    """Assign nodes to candidate clusters.

    Returns ``circle``, ``node``, ``load`` (the fraction of a block the node fills) and the
    cluster's ``n_blocks``. Each posting list is represented by its node with the fewest unique
    values, which is the most likely original.
    """
    postings = nodes.select(
        "node",
        "n_own",
        _max_missing_values(similarity).alias("spare"),
        greatest(lit(1 / block_nodes), col("n_shingles") / _BLOCK_SHINGLES).alias(
            "load"
        ),
        explode("values").alias("value"),
    )
    posting_lists = postings.groupBy("value").agg(
        count("*").alias("length"),
        F.min(struct("n_own", "node"))["node"].alias("circle"),
    )
    posting_lists = store(posting_lists.filter(col("length") > 1))
    rarest_first = Window.partitionBy("node").orderBy(
        asc_nulls_first("length"), "value"
    )
    members = store(
        join_lookup(postings.drop("n_own"), posting_lists, ["value"], "left")
        .withColumn("n_rarer", row_number().over(rarest_first) - 1)
        .filter(isnotnull("circle") & (col("n_rarer") <= col("spare")))
        .filter(col("node") != col("circle"))
        .select("circle", "node", "load")
        .distinct()
    )
    with_totals = with_group_aggregates(
        members, ["circle"], ["node"], n_blocks=(F.sum, col("load"))
    )
    return with_totals.withColumn("n_blocks", ceil("n_blocks"))


def _full_shingle_sets(
    texts: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    store: Materializer,
) -> DataFrame:
    """Compute the full shingle set of every cluster member and representative."""
    cluster_nodes = members.select(
        explode(array("node", "circle")).alias("node")
    ).distinct()
    node_lookup = store(
        nodes.join(cluster_nodes, "node").select("doc_id", "text_hash", "node")
    )
    node_texts = join_lookup(texts, node_lookup, ["doc_id", "text_hash"]).select(
        "node", "text"
    )
    return _with_shingles(node_texts.dropDuplicates(["node"]), similarity, None).select(
        "node", "values"
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one tile per salt, and add the cluster representative to every tile."""
    assignments = [
        df.select(
            "circle",
            array(lit(salt), pmod(xxhash64("node", lit(salt)), "n_blocks")).alias(
                "tile"
            ),
            explode(array("node", "circle")).alias("node"),
        )
        for salt, df in enumerate([members, members.filter(col("n_blocks") > 1)])
    ]
    return (
        reduce(DataFrame.union, assignments).distinct().withColumn("group", col("node"))
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Keep only the members that could have a near duplicate among their cluster's other members.

    Only non-unique shingles can overlap, which gives an upper bound (``reach``) on the size of a
    set's near duplicates. The smaller set of a matching pair must have a bound of at least its own
    size, so both bounds must be at least the size of the smallest such set in the cluster.
    """
    with_counts = _with_unique_value_count(
        sets.join(members, "node", "left_semi"), "node"
    )
    size = F.size("values").cast("long")
    size_bound = (100 + similarity.percent) * (
        size - col("n_own")
    ) / similarity.percent - size
    bound_cols = [
        size_bound.alias("reach"),
        when(size_bound >= size, size).alias("size"),
    ]
    with_bounds = store(members.join(with_counts.select("node", *bound_cols), "node"))
    with_min_size = with_group_aggregates(
        with_bounds, ["circle"], ["node"], smallest=(F.min, col("size"))
    )
    return with_min_size.filter(col("reach") >= col("smallest")).select(
        *members.columns
    )


def _remaining_tiles(members: DataFrame, store: Materializer) -> DataFrame:
    """Build tiles that pair each block outside a cluster's largest group with every other block."""
    group_loads = members.groupBy("circle", "group").agg(F.sum("load").alias("load"))
    clusters = group_loads.groupBy("circle").agg(
        max_by("group", "load").alias("largest"),
        ceil(F.max("load")).alias("n_inside"),
        ceil(F.sum("load") - F.max("load")).alias("n_outside"),
    )
    unresolved = join_lookup(
        members, store(clusters.filter(col("n_outside") > 0)), ["circle"]
    )

    in_largest = col("group") == col("largest")
    n_outside = col("n_outside")
    node_hash = xxhash64("node")
    block = when(in_largest, n_outside + pmod(node_hash, "n_inside"))
    n_partners = when(in_largest, n_outside).otherwise(n_outside + col("n_inside"))
    return (
        unresolved.withColumn("block", block.otherwise(pmod(node_hash, n_outside)))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter(col("partner") != col("block"))
        .select(
            "circle",
            sort_array(array("block", "partner")).alias("tile"),
            "node",
            "group",
        )
    )


def _links(tiles: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return verified edges (``a``, ``b``) between groups that share a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        before = tile["group"].to_numpy()
        after = similarity.merge_groups(
            [row.values.to_numpy() for row in tile["values"]], before
        )
        return pa.table({"a": before[before != after], "b": after[before != after]})

    tile_sets = tiles.join(sets, "node").drop("node")
    return tile_sets.groupBy("circle", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = rows.join(groups, "node", "left")
    return labelled.withColumn("group", coalesce("component", "node")).drop("component")
