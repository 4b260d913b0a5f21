"""Test that jobs aggregating all attendance marks use small partitions. All data is synthetic."""

from datetime import datetime

import pytest

from rollbook.models.jobs import predict_chronic_absence
from rollbook.quality.jobs import dq_batch_profile
from rollbook.sources import extracts
from rollbook.sources.landed import LandedSources
from rollbook.transforms import attendance
from tests.support import land, collect_sorted

TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@pytest.fixture
def task_sizes(spark, tmp_path, monkeypatch):
    """Land two years of marks and capture the partition size settings used to aggregate them."""
    marks = (
        {"suniq": 1, "ddate": datetime(y, 1, 6), "school_year": y} for y in (2025, 2026)
    )
    land(tmp_path, extracts.MARKS, marks)
    captured_sizes = []
    original_student_days = attendance.student_days
    original_sizes = [*map(spark.conf.get, TASK_SIZE_CONFIG_KEYS)]

    def student_days_spy(counts_df):
        captured_sizes.extend(
            map(counts_df.sparkSession.conf.get, TASK_SIZE_CONFIG_KEYS)
        )
        return original_student_days(counts_df)

    monkeypatch.setattr(attendance, "student_days", student_days_spy)
    yield captured_sizes
    assert [*map(spark.conf.get, TASK_SIZE_CONFIG_KEYS)] == original_sizes


def test_absence_forecast_aggregates_marks_in_small_partitions(
    spark, tmp_path, task_sizes
):
    forecast_df = predict_chronic_absence(spark, str(tmp_path))

    assert task_sizes == [str(8 << 20)] * 2 and forecast_df.sparkSession is spark
    assert collect_sorted(forecast_df, "local_id", "school_year") == [(1, 2026)]


def test_batch_profile_aggregates_marks_in_small_partitions(
    spark, tmp_path, task_sizes
):
    for extract in vars(extracts).values():
        if (
            isinstance(extract, extracts.Extract)
            and extract.name != extracts.MARKS.name
        ):
            land(tmp_path, extract, [])

    profile_df = dq_batch_profile(spark, str(tmp_path))

    assert task_sizes == [str(8 << 20)] * 2 and profile_df.sparkSession is spark
    assert collect_sorted(
        profile_df.filter("row_count > 0"), "row_count", "student_count"
    ) == [(2, 1)]


def test_landed_marks_are_read_in_small_splits_regardless_of_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    marks_df = session.range(8, numPartitions=8).selectExpr(
        "id AS suniq", "2026 AS school_year", "'kept' AS `an extra column`"
    )
    empty_df = session.createDataFrame([], extracts.MARKS.schema).limit(0)
    marks_df = marks_df.unionByName(empty_df, allowMissingColumns=True)
    marks_df.write.parquet(str(tmp_path / f"{extracts.MARKS.name}.parquet"))
    sources = LandedSources(session, str(tmp_path))

    counts_df = sources.attendance([2026])

    # Each file has a 4 MB open cost, so all eight would fit in one default 128 MB split.
    assert counts_df.rdd.getNumPartitions() >= 4 and counts_df.sparkSession is session
    assert collect_sorted(counts_df, "local_id") == [
        (local_id,) for local_id in range(8)
    ]
    assert sources.whole(extracts.MARKS).dtypes == marks_df.dtypes
