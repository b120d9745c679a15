"""Tests that published tables use ZSTD compression unless the session configures a codec."""

import pyarrow.parquet as pq
import pytest

from epitally.session import session_settings
from epitally.sources.catalog import overwrite_dataset, publish_partitioned_table
from tests.compare import assert_same_rows
from tests.feeds import make_daily_reports, make_dataframe


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_published_files_use_expected_compression_codec(
    spark, tmp_path, settings, codec
):
    df = make_dataframe(
        spark, make_daily_reports(range(9)) + make_daily_reports(range(9), lat=1.0)
    )
    with session_settings(spark, settings):
        unpartitioned_df = overwrite_dataset(df, str(tmp_path / "plain"))
        partitioned_df = publish_partitioned_table(
            unpartitioned_df, "packed", str(tmp_path / "by_day")
        )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}
    assert len(partitioned_df.inputFiles()) == 9
    assert_same_rows(partitioned_df, df.selectExpr("*", "to_date(last_update)"))
