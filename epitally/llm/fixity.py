"""Audit the replicas of a web archive against each other with Merkle trees.

Each tree is built once, at the replica's location. Its leaves are the records; the levels above are
two sizes of offset range, files, hash buckets of files (``shelf``), and the root. No node has more
than a few thousand children. An audit compares the roots and then descends level by level, reading
only the children of mismatched nodes.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    get,
    isnull,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from epitally.llm.frames import scratch_tables
from epitally.llm.warc import scan_warc
from epitally.operators.lookups import join_lookup
from epitally.workspace import materialize

LEVELS = ("record", "range", "wide_range", "file", "shelf", "root")

_RANGE_BITS = 16
_RANGES_PER_WIDE_RANGE_BITS = 7
_N_SHELVES = 1024
_MAX_LISTED_FILES = 200
_NODE_KEY = ["file", "position"]


def write_merkle_tree(spark: SparkSession, archive_path: str, tree_path: str) -> None:
    """Write the Merkle tree of an archive directory to a new directory, with one table per level.

    Nodes are keyed by ``file`` and ``position``. A node's ``digest`` covers the keys and digests of
    its children in order, so moving a record also changes the root. An empty file has no node, and
    an empty archive has no root.
    """
    records = scan_warc(spark, archive_path, with_content=False).drop(
        "content", "record_type"
    )
    nodes = records.withColumnRenamed("offset", "position")
    for level in LEVELS:
        nodes.write.parquet(f"{tree_path}/{level}")
        if level != "root":
            child_line = concat_ws(
                " ", length("file"), "file", "position", F.hex("digest")
            )
            sorted_lines = sort_array(collect_list("child"))["line"]
            digest = unhex(sha2(concat_ws("\n", lit(level), sorted_lines), 256))
            children = spark.read.schema(nodes.schema).parquet(f"{tree_path}/{level}")
            children = children.select(
                struct(*_NODE_KEY, child_line.alias("line")).alias("child"),
                _parent(level).alias("parent"),
            )
            nodes = children.groupBy("parent.file", "parent.position").agg(
                digest.alias("digest")
            )


def audit_replicas(spark: SparkSession, tree_paths: Mapping[str, str]) -> DataFrame:
    """Find all differences between replicas, given their ``tree_paths`` keyed by replica name.

    Each row reports a ``problem`` for one ``replica`` in one ``file``:

    - ``unreadable``: the bytes at ``offset`` and ``length`` are not a valid record.
    - ``missing``: another replica has a valid record that this one lacks.
    - ``altered``: the record is valid, but its bytes differ from the reference copy.
    - ``moved``: the record matches the reference copy but is at a different offset.

    The reference copy is the one held by the most replicas, with ties going to the replica listed
    first; ``good_replica``, ``good_offset`` and ``good_length`` give its location. Records with
    duplicate ids are paired in file order. Identical replicas produce no rows, even if they are
    empty or identically corrupted; use ``scan_warc`` to detect such corruption.
    """
    if len(tree_paths) < 2:
        raise ValueError("An audit needs at least two replicas")
    with scratch_tables(spark, "fixity") as store:
        mismatches, file_predicate = None, lit(True)
        for level in reversed(LEVELS):
            nodes = _read_level(spark, tree_paths, level).filter(file_predicate)
            if mismatches is not None:
                parents = mismatches.select(
                    struct(*_NODE_KEY).alias("parent")
                ).distinct()
                nodes = nodes.withColumn("parent", _parent(level))
                nodes = join_lookup(nodes, parents, ["parent"], "left_semi")
            n_matching = count("*").over(Window.partitionBy(*_NODE_KEY, "digest"))
            mismatches = store(
                nodes.withColumn("n", n_matching).filter(col("n") < len(tree_paths))
            )
            if mismatches.isEmpty():
                mismatches = _read_level(spark, tree_paths, "record").limit(0)
                break
            if level == "file":
                file_predicate = _file_filter(mismatches)
        return materialize(_classify_mismatches(mismatches, list(tree_paths)))


def _parent(level: str) -> Column:
    """Return the parent key for a node at the given level."""
    file, position = {
        "record": (col("file"), shiftright("position", _RANGE_BITS)),
        "range": (col("file"), shiftright("position", _RANGES_PER_WIDE_RANGE_BITS)),
        "wide_range": (col("file"), lit(0)),
        "file": (lit(""), crc32("file") % _N_SHELVES),
        "shelf": (lit(""), lit(0)),
    }[level]
    return struct(file.alias("file"), position.cast("long").alias("position"))


def _file_filter(nodes: DataFrame) -> Column:
    """Build a pushdown filter to prune scans of the large levels, if the nodes span few files."""
    files = [
        row.file for row in nodes.select("file").distinct().take(_MAX_LISTED_FILES + 1)
    ]
    return col("file").isin(files) if len(files) <= _MAX_LISTED_FILES else lit(True)


def _read_level(
    spark: SparkSession, tree_paths: Mapping[str, str], level: str
) -> DataFrame:
    tables = [
        spark.read.parquet(f"{tree_path}/{level}").withColumn(
            "number", lit(replica_index)
        )
        for replica_index, tree_path in enumerate(tree_paths.values())
    ]
    return reduce(DataFrame.unionByName, tables)


def _classify_mismatches(leaves: DataFrame, replica_names: list[str]) -> DataFrame:
    """Classify mismatched leaves as unreadable, missing, altered or moved for each replica."""
    replicas = array(*map(lit, replica_names))
    leaves = leaves.withColumnRenamed("position", "offset")
    unreadable = leaves.filter(~col("sound")).select(
        replicas[col("number")].alias("replica"),
        "file",
        lit("unreadable").alias("problem"),
        "offset",
        "length",
    )

    def build_sort_key(copy: Column) -> Column:
        """Build a key that sorts the reference copy first."""
        same_digest = F.filter(
            "copies", lambda other: other["digest"] == copy["digest"]
        )
        same_offset = F.filter(
            same_digest, lambda other: other["offset"] == copy["offset"]
        )
        return struct(-size(same_digest), -size(same_offset), copy.alias("copy"))

    occurrence = row_number().over(
        Window.partitionBy("file", "record_id", "number").orderBy("offset")
    )
    copy = struct("number", "offset", "length", "digest", "url")
    replica_copy = get(
        F.filter("copies", lambda copy: copy["number"] == col("number")), 0
    )
    problem = (
        when(isnull("own"), "missing")
        .when(col("own.digest") != col("good.digest"), "altered")
        .when(col("own.offset") != col("good.offset"), "moved")
    )
    records = (
        leaves.filter("sound")
        .withColumn("twin", occurrence)
        .groupBy("file", "record_id", "twin")
        .agg(collect_list(copy).alias("copies"))
        .withColumn("good", array_min(transform("copies", build_sort_key))["copy"])
        .select("*", posexplode(replicas).alias("number", "replica"))
        .withColumn("own", replica_copy)
        .select(
            "replica",
            "file",
            problem.alias("problem"),
            "own.offset",
            "own.length",
            "record_id",
            "good.url",
            replicas[col("good.number")].alias("good_replica"),
            col("good.offset").alias("good_offset"),
            col("good.length").alias("good_length"),
        )
    )
    return records.dropna(subset="problem").unionByName(
        unreadable, allowMissingColumns=True
    )
