"""Tests for lake tables: merges, atomic commits and SQL queries."""

from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tests.building import day, collect_sorted_rows
from vitalstrata.lake import Lake, TableSpec
from vitalstrata.lake.folders import Folder
from vitalstrata.operators.frames import create_local_df

DAYS_SPEC = TableSpec("bronze", "days", ("subject_id", "date"), "date")
LATEST_FIRST = "revision DESC"


@pytest.fixture
def batch(spark):
    return lambda *rows: create_local_df(
        spark, rows, "subject_id bigint, date date, revision int, note string"
    )


def test_upsert_keeps_highest_precedence_row_regardless_of_arrival_order(lake, batch):
    table = lake.table(DAYS_SPEC)
    table.upsert(
        batch((1, day(1), 2, "new"), (1, day(2), 1, "old"), (1, day(3), 1, "alone")),
        LATEST_FIRST,
    )
    late_df = batch(
        (1, day(1), 1, "stale"),
        (1, day(2), 3, None),
        (1, day(2), 2, "passed"),
        (2, day(1), 1, "other"),
    )
    expected = [
        (1, day(1), 2, "new"),
        (1, day(2), 3, None),
        (1, day(3), 1, "alone"),
        (2, day(1), 1, "other"),
    ]
    for _ in range(2):
        table.upsert(late_df, LATEST_FIRST)
        assert collect_sorted_rows(table.read()) == expected


def test_upsert_treats_null_keys_as_equal_and_accepts_an_empty_batch(lake, batch):
    table = lake.table(DAYS_SPEC)
    for batch_df in (
        batch(),
        batch((1, None, 1, "a")),
        batch((1, None, 2, "b")),
        batch(),
    ):
        table.upsert(batch_df, LATEST_FIRST)
    assert collect_sorted_rows(table.read()) == [(1, None, 2, "b")]


def test_upsert_rewrites_only_files_with_matching_keys(lake, batch, monkeypatch):
    monkeypatch.setattr("vitalstrata.lake.table.FOLDER_ROWS", 3)
    table = lake.table(DAYS_SPEC)
    table.upsert(batch(*((1, day(n), 1, "first") for n in range(1, 10))), LATEST_FIRST)
    files_before = set(table.read().inputFiles())
    table.upsert(batch((1, day(9), 2, "second")), LATEST_FIRST)
    (removed_file,) = files_before - set(table.read().inputFiles())
    assert len(files_before) == 3
    assert [Path(folder).parts[-2:] for folder in table.unused_folders()] == [
        Path(removed_file).parts[-3:-1]
    ]
    assert table.read().count() == 9
    changes_df = table.changes(table.version(1), table.version())
    assert collect_sorted_rows(changes_df) == [
        (1, day(9), 1, "first"),
        (1, day(9), 2, "second"),
    ]


def test_schema_evolution_adds_columns_and_never_drops_them(lake, batch):
    table = lake.table(DAYS_SPEC)
    table.upsert(batch((1, day(1), 1, "a")), LATEST_FIRST)
    table.upsert(
        batch((1, day(2), 1, "b")).withColumnRenamed("note", "remark"), LATEST_FIRST
    )
    assert collect_sorted_rows(table.read(), "date", "note", "remark") == [
        (day(1), "a", None),
        (day(2), None, "b"),
    ]


def test_failed_write_leaves_table_unchanged(lake, batch):
    table = lake.table(DAYS_SPEC)
    table.replace(batch((1, day(1), 1, "sound")))
    failing_df = table.read().selectExpr(
        "* EXCEPT (note)", "string(raise_error('made-up failure')) AS note"
    )
    for write in (table.replace, lambda df: table.upsert(df, LATEST_FIRST)):
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
        assert collect_sorted_rows(table.read()) == [(1, day(1), 1, "sound")]


def test_reader_keeps_its_snapshot_when_table_is_replaced(lake, batch):
    snapshot_df = lake.store(DAYS_SPEC, batch((1, day(1), 1, "old")))
    replaced_df = lake.store(DAYS_SPEC, snapshot_df.replace("old", "new"))
    assert collect_sorted_rows(snapshot_df, "note") + collect_sorted_rows(
        replaced_df, "note"
    ) == [("old",), ("new",)]


def test_insert_missing_and_overwrite_keys(lake, batch):
    table = lake.table(DAYS_SPEC)
    table.insert_missing(batch((1, day(1), 1, "a")))
    table.insert_missing(batch((1, day(1), 2, "ignored"), (1, day(2), 2, "b")))
    table.overwrite_keys(batch((1, day(2), 0, "c")))
    lake.open("bronze.days").compact()
    assert collect_sorted_rows(table.read(), "date", "note") == [
        (day(1), "a"),
        (day(2), "c"),
    ]
    assert len(table.version().folders) == 1


def test_version_numbers_increment_from_one(lake, batch):
    table = lake.table(DAYS_SPEC)
    assert table.version() is None
    for number in range(1, 10):
        table.replace(batch(), {"note": number})
        assert (table.version().number, table.version().tags) == (
            number,
            {"note": number},
        )


def test_version_cannot_be_published_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "première")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "première"


def test_temporary_folder_is_deleted_on_failure(spark):
    with pytest.raises(KeyError), Folder.temporary(spark) as folder:
        folder.publish_text("part", "content")
        raise KeyError
    assert not folder.exists()


def test_sql_resolves_tables_by_layer_and_name(lake, batch):
    lake.store(DAYS_SPEC, batch((1, day(2), 1, "silver.none"), (1, day(1), 1, "b")))
    query = """
        -- gold.missing isn't read
        SELECT bronze.days.date, note = 'silver.none' AS matches FROM Bronze.Days ORDER BY date;
    """
    assert [tuple(row) for row in lake.sql(query).collect()] == [
        (day(1), False),
        (day(2), True),
    ]
    assert lake.table_names() == ["bronze.days"]


@pytest.mark.parametrize(
    "query",
    [
        "SELECT note FROM `bronze`.`days`",
        "SELECT `bronze`.days.note FROM bronze . `Days`",
        "SELECT bronze.note FROM bronze.days AS bronze",
        "SELECT gold.`bronze.days` FROM (SELECT note AS `bronze.days` FROM bronze.days) gold",
    ],
)
def test_sql_supports_quoted_identifiers_and_aliases_matching_layer_names(
    lake, batch, query
):
    lake.store(DAYS_SPEC, batch((1, day(1), 1, "a")))
    assert collect_sorted_rows(lake.sql(query)) == [("a",)]


@pytest.mark.parametrize(
    "statement",
    ["INSERT INTO bronze.days SELECT * FROM bronze.days", "DROP TABLE bronze.days"],
)
def test_sql_rejects_dml_and_ddl(lake, batch, statement):
    lake.store(DAYS_SPEC, batch((1, day(1), 1, "a")))
    with pytest.raises(ParseException):
        lake.sql(statement)


def test_reading_missing_table_raises_file_not_found(lake):
    with pytest.raises(FileNotFoundError, match="bronze.days"):
        lake.read(DAYS_SPEC)


def test_lake_path_supports_special_characters(spark, tmp_path, batch):
    table = Lake(spark, str(tmp_path / "année 2025" / "team=a")).table(DAYS_SPEC)
    for revision in (1, 2):
        table.upsert(batch((1, day(1), revision, "a")), LATEST_FIRST)
    assert collect_sorted_rows(table.read()) == [(1, day(1), 2, "a")]
