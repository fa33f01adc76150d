"""Tests for file I/O, commit logs, append-only tables, snapshot tables and scratch storage."""

from __future__ import annotations

import csv
import math
import random
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoreloom.operators.sizing import is_small
from scoreloom.sources.appends import AppendOnlyTable
from scoreloom.sources.csv_files import infer_schema, read_csv, write_csv
from scoreloom.sources.folders import Folder, CommitLog
from scoreloom.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP,
    ZONED_TIMESTAMP,
    SchemaMismatch,
    conform_to_schema,
    record,
    widen_types,
)
from scoreloom.sources.scratch import (
    materialize_to_scratch,
    releasing_pins,
    get_shared_folder,
)
from scoreloom.sources.snapshots import SnapshotTable
from tests.comparing import assert_same_rows, make_df

JOB_FAILURE = (PySparkException, Py4JJavaError)


def test_write_csv_preserves_text_and_overwrites(spark, folder):
    texts = [
        " padded ",
        'a "b", c',
        "two\nlines",
        "old\rbreak",
        "back\\slash\\",
        '\\"',
        "#hash",
        "\U0001f600",
        None,
    ]
    rows = [(2**63 - 1 - i, text, 1e-7 * i) for i, text in enumerate(texts)]
    df = make_df(spark, rows, "id long, text string, amount double").repartition(3)
    for _ in range(2):
        write_csv(df, folder / "csv")

    assert_same_rows(
        read_csv(folder / "csv", df.schema).collect(), [(False, *row) for row in rows]
    )
    written_texts = []
    for path in Path(folder.path).glob("csv/*.csv"):
        with path.open(newline="") as file:
            written_texts += [entry["text"] for entry in csv.DictReader(file)]
    assert sorted(written_texts) == sorted(text or "" for text in texts)


def test_csv_round_trip_preserves_random_text(spark, folder):
    rng = random.Random(8)
    texts = {
        "".join(rng.choices('a ",\\\n\r\t\0#\ufeff\u2028', k=rng.randint(1, 5)))
        for _ in range(4000)
    }
    df = make_df(
        spark,
        [(i, text, 1) for i, text in enumerate(texts)],
        "id long, text string, last long",
    )
    write_csv(df, folder)
    assert_same_rows(
        read_csv(folder, df.schema).drop("malformed").collect(), df.collect()
    )


def test_write_refuses_to_overwrite_non_table_files(spark, folder):
    Path(folder.path, "notes.txt").write_text("not a table")
    for write in (write_csv, lambda df, target: target.write(df)):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), folder)
    assert Path(folder.path, "notes.txt").exists()


def test_job_cannot_overwrite_its_own_input(spark, folder):
    input_df = (folder / "a table").write(spark.range(3))
    with pytest.raises(FileExistsError, match="is read by the job"):
        write_csv(input_df, folder / "a table")
    assert input_df.count() == 3


@pytest.mark.parametrize("multiline", [True, False])
def test_read_csv_handles_null_tokens_and_malformed_records(folder, multiline):
    # Synthetic input; the last three records are intentionally malformed.
    lines = ["n,x,t", "1,2,M", 'NA,"null",', "3,4.5,None", "1,2", "1,2,a,b", "1,two,M"]
    Path(folder.path, "in.csv").write_text("\r\n".join(lines))
    rows = read_csv(
        folder, record(n=BIGINT, x=DOUBLE, t=STRING), multiline=multiline
    ).collect()
    assert (
        rows
        == [(False, 1, 2.0, "M"), (False, None, None, None), (False, 3, 4.5, None)]
        + [(True, *[None] * 3)] * 3
    )
    with pytest.raises(JOB_FAILURE):
        read_csv(folder, record(x=DOUBLE, n=BIGINT, t=STRING)).collect()


def test_infer_schema_ignores_null_tokens(folder):
    Path(folder.path, "in.csv").write_text("n,x,t,none\n1,2,3,\nNA,2.5,M,NA\n")
    assert infer_schema(folder) == record(n=BIGINT, x=DOUBLE, t=STRING, none=STRING)


@pytest.mark.parametrize("multiline", [True, False])
def test_read_csv_handles_infinity_booleans_timestamps_and_special_column_names(
    sliced, tmp_path, multiline
):
    lines = [
        "loan.amount,is `new`,seen at,day,mixed",
        "Infinity,True,2024-03-10T08:00:00.000001+05:30,2024-03-10 02:30,1",
        "-inf,FALSE,NA,,true",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    folder = Folder(sliced, str(tmp_path))
    schema = infer_schema(folder, multiline=multiline)
    assert schema.names == lines[0].split(",")
    assert [field.dataType for field in schema] == [
        DOUBLE,
        BOOLEAN,
        ZONED_TIMESTAMP,
        TIMESTAMP,
        STRING,
    ]
    assert widen_types(
        read_csv(folder, schema, multiline=multiline), record(**{"seen at": TIMESTAMP})
    ).collect() == [
        (
            False,
            math.inf,
            True,
            datetime(2024, 3, 10, 2, 30, 0, 1),
            datetime(2024, 3, 10, 2, 30),
            "1",
        ),
        (False, -math.inf, False, None, None, "true"),
    ]
    assert read_csv(folder, schema, finite_only=True).filter("malformed").count() == 2


def test_conform_to_schema_widens_types_and_reports_mismatches(spark):
    df = make_df(spark, [(1, "x")], "a int, b string")
    assert conform_to_schema(df, record(b=STRING, a=BIGINT)).dtypes == [
        ("b", "string"),
        ("a", "bigint"),
    ]
    with pytest.raises(SchemaMismatch, match="b is string, not double; c is missing"):
        conform_to_schema(df, record(a=BIGINT, b=DOUBLE, c=DOUBLE))


def test_commit_log_numbers_entries_and_detects_write_conflicts(folder):
    log = CommitLog(folder / "notes")
    for i in range(10):
        assert log.count() == i
        log.append({"number": i})
    with pytest.raises(FileExistsError):
        log.append({"number": "late"}, after=9)
    assert log.last() == {"number": 9}


def test_append_ignores_staging_files_from_aborted_write(spark, folder):
    table = AppendOnlyTable(folder / "log", record(id=BIGINT), ["id"])
    assert table.read().count() == 0
    table.add(spark.range(3).coalesce(1))
    staging_dir = Path(
        table.folder.path, "_temporary", "0", "task_202501010000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    shutil.copy(
        next(Path(table.folder.path).glob("*.parquet")),
        staging_dir / "part-left-behind.parquet",
    )
    table.add(spark.range(5))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]


def test_failed_write_preserves_previous_snapshot(spark, folder):
    table = SnapshotTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3), step=1)
    old_snapshot_df = table.read()
    with pytest.raises(JOB_FAILURE):
        table.replace(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()), step=2
        )
    assert (table.read().count(), table.notes()) == (3, {"step": 1})
    table.replace(spark.range(5))
    assert (old_snapshot_df.count(), table.read().count(), table.notes()) == (
        3,
        5,
        {"step": 1},
    )


@pytest.mark.parametrize(("n_stored", "folders"), [(3, [2, 3, 1]), (50_000, [2, 3, 2])])
def test_compaction_rewrites_base_only_when_upserts_are_relatively_large(
    spark, folder, n_stored, folders
):
    base = folder / "base"
    table = SnapshotTable(folder / "table", max_upserts=2)
    table.adopt(
        base, base.write(spark.range(n_stored).selectExpr("id AS k", "5L AS t")).schema
    )
    folder_counts = []
    for batch in ([(1, 4), (-1, 1), (-1, 2)], [(2, 6)], [(-1, 0)]):
        table.upsert(make_df(spark, batch, "k long, t long"), ["k"], ["t"])
        folder_counts.append(
            len({Path(path).parent for path in table.read().inputFiles()})
        )
    assert (
        folder_counts == folders
        and table.read().count() - 1 == base.read().count() == n_stored
    )
    assert sorted(table.read().filter("k < 3").collect()) == [
        (-1, 2),
        (0, 5),
        (1, 5),
        (2, 6),
    ]


def test_key_lookup_prunes_buckets(spark, folder):
    table = SnapshotTable(folder / "table", bucket_key="k", bucket_bytes=200)
    source = folder / "source"
    table.replace(
        source.write(spark.range(0, 2000, 1, 1).selectExpr("id AS k", "5L AS t"))
    )
    keys_df = make_df(spark, [(7,), (7,), (8,)], "k int")
    assert (
        len(table.read().inputFiles()) >= 32
        and len(table.read(keys_df).inputFiles()) <= 2
    )
    assert table.read(keys_df.limit(0)).isEmpty()
    table.upsert(make_df(spark, [(7, 6), (8, 4)], "k long, t long"), ["k"], ["t"])
    assert sorted(table.read(keys_df).join(keys_df, "k", "left_semi").collect()) == [
        (7, 6),
        (8, 5),
    ]


def test_scratch_files_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with releasing_pins():
        path = Path(
            materialize_to_scratch(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_requires_checkpoint_dir_regardless_of_input_size():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        is_small(SimpleNamespace(sparkSession=session))
