"""Tests for feature store jobs: output, input validation and preservation of existing data."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scoreloom.features.history import FeatureHistory
from scoreloom.jobs.onboard import onboard
from scoreloom.jobs.workspace import Workspace
from scoreloom.loans import LOAN_FEATURES
from scoreloom.plans import feature_store
from scoreloom.sources.schemas import SchemaMismatch
from scoreloom.tables import EXPORTED_AT, Tables
from tests.comparing import assert_same_table, make_df


def files_in(path: Path) -> set[str]:
    return {file.name for file in path.glob("*.parquet")}


def test_schema_mismatch_fails_before_any_write(spark, odd_dir, folder):
    history_df = (
        Tables(spark, odd_dir)
        .read("feature_history")
        .drop("age")
        .withColumn("credit_score", F.lit(1.5))
    )
    with pytest.raises(
        SchemaMismatch, match="age is missing; credit_score is double, not bigint"
    ):
        Workspace(folder).store.load(history_df, "feature_row_id", EXPORTED_AT)
    assert not list(Path(folder.path).iterdir())


def test_only_declared_features_can_be_requested(spark, odd_dir):
    features_df = feature_store.feature_lookup(
        spark, odd_dir, ["loan_features:age", "gender"]
    )
    assert features_df.columns[-2:] == ["age", "gender"]
    with pytest.raises(KeyError, match="approved, other:age"):
        LOAN_FEATURES.resolve(["approved", "other:age"])


def test_materialization_records_view_metadata_and_is_idempotent(
    spark, odd_dir, empty_dir, folder
):
    first_df, second_df = (
        feature_store.materialize_features(spark, odd_dir, folder.path)
        for _ in range(2)
    )
    assert_same_table(second_df, first_df)
    view = Workspace(folder).store.table.notes()["view"]
    assert (view["key"], view["time_field"], view["lifetime_days"]) == (
        "applicant_id",
        "event_timestamp",
        365,
    )
    assert len(view["fields"]) == 10
    assert (
        feature_store.materialize_features(spark, empty_dir, folder.path).count() == 0
    )


def test_incremental_upserts_match_single_upsert(spark, odd_dir, folder):
    expected_df = feature_store.snapshot_upsert(spark, odd_dir).drop("action")
    store = Workspace(folder).store
    for end in (datetime(2024, 12, 1), EXPORTED_AT, EXPORTED_AT):
        feature_store.snapshot_upsert(spark, odd_dir, folder.path, as_of=end)
        assert store.loaded_until() == end
    assert_same_table(store.read().select(*expected_df.columns), expected_df)


def test_incremental_load_fills_gap_left_by_previous_load(spark, odd_dir, folder):
    expected_df = feature_store.materialize_features(spark, odd_dir)
    history_df = Tables(spark, odd_dir).read("feature_history")
    store = Workspace(folder).store
    store.load(history_df, "feature_row_id", end=datetime(2024, 1, 1))
    store.load(history_df, "feature_row_id", end=EXPORTED_AT, start=EXPORTED_AT)
    store.load(history_df, "feature_row_id", end=EXPORTED_AT)
    assert_same_table(store.read(), expected_df)


def test_backfill_overwrites_only_requested_partitions(
    spark, odd_dir, empty_dir, folder
):
    months = [date(2024, 5, 1), date(2024, 6, 1)]
    snapshots_df = feature_store.snapshot_backfill(spark, odd_dir, folder.path, months)
    june_snapshot = snapshots_df.filter("snapshot_date = '2024-06-01'").toArrow()
    paths = [
        Path(folder.path, "snapshots", f"snapshot_date={month}") for month in months
    ]
    files_before = list(map(files_in, paths))
    assert_same_table(
        feature_store.snapshot_backfill(spark, odd_dir, folder.path, months[1:]),
        june_snapshot,
    )
    assert files_in(paths[0]) == files_before[0] and files_in(paths[1]).isdisjoint(
        files_before[1]
    )
    assert (
        feature_store.snapshot_backfill(
            spark, empty_dir, folder.path, months[1:]
        ).count()
        == 0
    )
    assert files_in(paths[0]) == files_before[0]


def test_append_validates_schema_and_writes_only_affected_partitions(spark, folder):
    schema = "id long, t timestamp_ntz, v double"
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 1, 2, 23, 59)
    history = FeatureHistory(folder, ["id"], "t")
    history.append(
        make_df(spark, [(1, old_ts, 1.0), (2, new_ts, 2.0), (3, None, 3.0)], schema)
    )
    files_before = files_in(Path(folder.path, "event_date=2024-01-01"))
    history.append(
        make_df(
            spark,
            [(2, new_ts, 2.0), (3, None, 3.0), (4, new_ts, 4.0), (4, new_ts, 4.0)],
            schema,
        )
    )
    with pytest.raises(SchemaMismatch, match="v is string"):
        history.append(
            make_df(spark, [(5, new_ts, "five")], "id long, t timestamp_ntz, v string")
        )
    assert sorted(row.id for row in history.read().collect()) == [1, 2, 3, 4]
    assert files_in(Path(folder.path, "event_date=2024-01-01")) == files_before


def test_appended_history_supports_point_in_time_join(spark, odd_dir, folder):
    feature_store.feature_history_append(spark, odd_dir, folder.path)
    target = Tables(spark, folder.path)
    source = Tables(spark, odd_dir)
    history_df = target.read("feature_history")
    assert (
        history_df.filter("created_at IS NOT NULL")
        .select("feature_row_id")
        .distinct()
        .count()
        == history_df.count()
    )
    target.location("loan_applications").write(source.read("loan_applications"))
    joined_dfs = [
        feature_store.point_in_time_join(spark, data_dir)
        for data_dir in (folder.path, odd_dir)
    ]
    assert_same_table(*(df.filter("applied_at < '2025-01-01'") for df in joined_dfs))


def test_tz_aware_timestamps_are_loaded_and_joined_as_utc(sliced, odd_dir, tmp_path):
    source = Tables(sliced, odd_dir)
    tz_aware = Tables(sliced, str(tmp_path))
    utc_timestamp = F.concat(F.col("event_timestamp").cast("string"), F.lit("Z")).cast(
        "timestamp"
    )
    history_df = source.read("feature_history").withColumn(
        "event_timestamp", utc_timestamp
    )
    history_df = tz_aware.location("feature_history").write(history_df)
    assert_same_table(
        *(
            feature_store.materialize_features(sliced, tables.data_dir)
            for tables in (tz_aware, source)
        )
    )
    expected_df = feature_store.point_in_time_join(sliced, odd_dir)
    entity_df = source.read("loan_applications").select(expected_df.columns[:4])
    actual_df = LOAN_FEATURES.historical_features(
        entity_df, "applied_at", history_df, "feature_row_id", expected_df.columns[6:]
    )
    assert_same_table(actual_df, expected_df)


def test_onboard_infers_schema_and_builds_snapshot(folder):
    # Synthetic export; the last record is intentionally truncated.
    lines = [
        "Shop.Code,Seen At,No,action,Open?",
        "a,2025-01-02T05:30:00+05:30,1,1.5,true",
        "a,2025-01-01T16:00:00-08:00,2,inf,false",
        "a,2025-02-01T00:00:01Z,3,0,true",
        "b,NA,4,0,true",
        "c",
    ]
    Path(folder.path, "export.csv").write_text("\n".join(lines))
    store = onboard(
        folder / "export.csv",
        folder / "shops",
        "Shop.Code",
        "Seen At",
        "No",
        EXPORTED_AT,
    )
    expected = {
        "shop_code": "a",
        "seen_at": datetime(2025, 1, 2),
        "no": 2,
        "action_4": math.inf,
        "open": False,
    }
    assert [row.asDict() for row in store.read().collect()] == [expected]
    records_df = (folder / "shops" / "records").read()
    assert (records_df.count(), dict(records_df.dtypes)["seen_at"]) == (5, "timestamp")
    with pytest.raises(SchemaMismatch, match="open is boolean"):
        onboard(
            folder / "export.csv",
            folder / "wrong",
            "Shop.Code",
            "Open?",
            "No",
            EXPORTED_AT,
        )
    assert not (folder / "wrong").exists()
