"""Fixity tests using synthetic, deliberately corrupted WARC archives."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql.functions import col, length, lit

from epitally.llm.fixity import audit_replicas, write_merkle_tree
from epitally.llm.warc import resource_record, scan_warc, write_warc
from tests.compare import sorted_rows
from tests.llm.corpora import read_sample_rows, with_conflicting_columns


def make_warc_record(record_id, content):
    digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
    fields = f"WARC-Record-ID: {record_id}\r\nWARC-Block-Digest: sha1:{digest}\r\n"
    header = f"WARC/1.0\r\nWARC-Type: resource\r\n{fields}content-length:{len(content)}\r\n\r\n"
    return header.encode() + content + b"\r\n\r\n"


RECORDS = [
    make_warc_record(f"r{n:02}", random.Random(n).randbytes(9000)) for n in range(30)
]
RECORD_SIZE = len(RECORDS[0])
WARC_BYTES = b"".join(RECORDS)


def write_pages(pages, output_dir, **options):
    timestamp = lit("2021-03-14 02:30:00")
    record = resource_record(col("page_id"), col("url"), col("html"), timestamp)
    write_warc(pages.withColumn("record", record), str(output_dir), **options)


def build_replica_trees(spark, base_dir, **replicas):
    for name, files in replicas.items():
        (base_dir / name / "sub folder").mkdir(parents=True)
        for file, data in files.items():
            (base_dir / name / file).write_bytes(data)
        write_merkle_tree(spark, str(base_dir / name), f"{base_dir}/{name}-tree")
    return {name: f"{base_dir}/{name}-tree" for name in replicas}


def collect_audit_findings(spark, trees):
    columns = (
        "replica",
        "file",
        "problem",
        "offset",
        "length",
        "record_id",
        "good_replica",
    )
    return sorted_rows(audit_replicas(spark, trees).select(*columns))


def test_pages_round_trip_through_gzip_compatible_archive(spark, sample, tmp_path):
    write_pages(
        spark.read.parquet(f"{sample}/pages.parquet"),
        tmp_path / "a",
        records_per_file=100,
    )
    pages = read_sample_rows(sample, "pages")
    scanned = scan_warc(spark, str(tmp_path / "a"))
    expected = [(page["url"], page["html"].encode(), True) for page in pages]
    assert sorted_rows(scanned.select("url", "content", "sound")) == sorted_rows(
        expected
    )
    files = {
        path.name: path.read_bytes() for path in (tmp_path / "a").glob("*.warc.gz")
    }
    assert sorted_rows(scanned.groupBy("file").sum("length")) == sorted(
        (name, len(data)) for name, data in files.items()
    )
    decompressed = b"".join(map(gzip.decompress, files.values()))
    assert len(files) == 3 and decompressed.count(
        b"\r\nWARC-Date: 2021-03-14T02:30:00Z\r\n"
    ) == len(pages)


def test_handles_edge_case_pages(spark, tmp_path):
    huge = "x" * (17 << 20)
    nested = make_warc_record("inner", b"text").decode()
    rows = [
        (None, None, None),
        (1, "a\r\nb", ""),
        (2, "c", huge),
        *[(3, "d", nested)] * 2,
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)
    write_pages(with_conflicting_columns(pages, "record value"), tmp_path / "a")
    result = scan_warc(spark, str(tmp_path / "a")).select(
        "url", length("content"), "sound"
    )
    sizes = [("ab", 0), ("about:blank", 0), ("c", len(huge)), *[("d", len(nested))] * 2]
    assert sorted_rows(result) == [(*row, True) for row in sizes]


def test_audit_locates_every_corruption_type(spark, tmp_path):
    members = [gzip.compress(record, mtime=0) for record in RECORDS[:3]]
    intact = {
        "flipped.warc": WARC_BYTES,
        "cut.warc": WARC_BYTES,
        "forged.warc": WARC_BYTES,
        "twins.warc": RECORDS[0] * 2 + RECORDS[1],
        "sub folder/lost.warc": RECORDS[0],
        "zipped.warc.gz": b"".join(members),
        "intact.warc": WARC_BYTES,
    }
    corrupted = intact | {
        "flipped.warc": WARC_BYTES.replace(RECORDS[20][-99:-90], bytes(9)),
        "cut.warc": WARC_BYTES[:-100],
        "forged.warc": WARC_BYTES.replace(
            RECORDS[9], make_warc_record("r09", bytes(9000))
        ),
        "twins.warc": RECORDS[0] + RECORDS[1],
        "sub folder/lost.warc": b"",
        "zipped.warc.gz": members[0] + b"??" + members[1][2:] + members[2],
    }
    assert collect_audit_findings(
        spark, build_replica_trees(spark, tmp_path, a=corrupted, b=intact, c=intact)
    ) == [
        ("a", "cut.warc", "missing", None, None, "r29", "b"),
        (
            "a",
            "cut.warc",
            "unreadable",
            29 * RECORD_SIZE,
            RECORD_SIZE - 100,
            None,
            None,
        ),
        ("a", "flipped.warc", "missing", None, None, "r20", "b"),
        ("a", "flipped.warc", "unreadable", 20 * RECORD_SIZE, RECORD_SIZE, None, None),
        ("a", "forged.warc", "altered", 9 * RECORD_SIZE, RECORD_SIZE, "r09", "b"),
        ("a", "sub folder/lost.warc", "missing", None, None, "r00", "b"),
        ("a", "twins.warc", "missing", None, None, "r00", "b"),
        ("a", "twins.warc", "moved", RECORD_SIZE, RECORD_SIZE, "r01", "b"),
        ("a", "zipped.warc.gz", "missing", None, None, "r01", "b"),
        (
            "a",
            "zipped.warc.gz",
            "unreadable",
            len(members[0]),
            len(members[1]),
            None,
            None,
        ),
    ]


def test_audit_skips_matching_subtrees_and_prefers_first_replica_on_tie(
    spark, tmp_path
):
    tampered = WARC_BYTES.replace(RECORDS[29], make_warc_record("r29", bytes(9000)))
    trees = build_replica_trees(
        spark, tmp_path, a={"f.warc": WARC_BYTES}, b={"f.warc": tampered}
    )
    # Drop a leaf from a subtree that matches across replicas; the audit should never visit it.
    leaves = spark.read.parquet(f"{trees['b']}/record").filter("position > 0").toArrow()
    spark.createDataFrame(leaves).write.parquet(
        f"{trees['b']}/record", mode="overwrite"
    )
    assert collect_audit_findings(spark, trees) == [
        ("b", "f.warc", "altered", 29 * RECORD_SIZE, RECORD_SIZE, "r29", "a")
    ]
    assert collect_audit_findings(spark, {"a": trees["a"], "again": trees["a"]}) == []


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_pages(
        spark.createDataFrame([], "page_id long, url string, html string"),
        tmp_path / "e",
    )
    write_merkle_tree(spark, str(tmp_path / "e"), empty_tree := str(tmp_path / "tree"))
    assert collect_audit_findings(spark, {"a": empty_tree, "b": empty_tree}) == []
    trees = {"a": empty_tree} | build_replica_trees(
        spark, tmp_path, b={"f.warc": RECORDS[0]}
    )
    assert collect_audit_findings(spark, trees) == [
        ("a", "f.warc", "missing", None, None, "r00", "b")
    ]
    with pytest.raises(ValueError, match="two replicas"):
        audit_replicas(spark, {"a": empty_tree})
