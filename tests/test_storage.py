from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows, assert_same_table
from tests.made_up import create_df, payload, make_registry_row, stored, utc
from tidemark.operators.mart import build_extended_mart
from tidemark.session import new_scratch_dir
from tidemark.sources.envelopes import parse_envelopes
from tidemark.sources.exports import read_export, write_export
from tidemark.sources.folders import read_files_by_path, read_folder, extract_archive
from tidemark.sources.store import Table
from tidemark.sources.warehouse import Warehouse


def ids(df):
    return sorted(row.id for row in df.collect())


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "a")
    second = new_scratch_dir(spark, "a")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())
    assert (
        spark.conf.get(
            "spark.checkpoint.dir", spark.conf.get("spark.sql.warehouse.dir")
        ).split("//")[-1]
        in first
    )


def test_table_appends_replaces_and_skips_duplicate_tags(spark, tmp_path):
    assert ids(Table(spark, str(tmp_path / "absent"), "id bigint").read()) == []
    table = Table(
        spark, str(tmp_path), "id bigint, note string", lambda: spark.range(1)
    )
    table.append(spark.range(1, 2), "first").append(spark.range(8, 9), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id")).append(spark.range(2, 3))
    assert (ids(snapshot_df), ids(table.read()), ids(table.read_tagged("first"))) == (
        [0, 1],
        [2, 10, 11],
        [1],
    )
    assert len(table.current_folders()) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint").replace(spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(0, 80, 1, 8).selectExpr(
                "IF(id < 79, id, raise_error('stopped')) AS id"
            ),
            "second",
        )
    assert ids(table.read()) == [0, 1, 2] and not table.has("second")
    assert ids(table.replace(spark.range(1), "second").read()) == [0]


def test_warehouse_persists_initial_data_dir_and_rejects_another(
    spark, tmp_path, small_dir, data_dir
):
    initial_count = (
        Warehouse.open(spark, str(tmp_path), small_dir).read("raw_api").count()
    )
    assert (
        Warehouse.open(spark, str(tmp_path)).read("raw_api").count()
        == initial_count
        > 0
    )
    with pytest.raises(ValueError, match="was started from"):
        Warehouse.open(spark, str(tmp_path), data_dir)


def test_arbitrary_paths_round_trip_without_path_traversal(spark, tmp_path):
    paths = [
        "a/b.csv",
        "../up",
        "/rooted",
        "_hidden/.dot",
        "a//b",
        "Öl & gas/x+y 100%.gz",
        "c:[*]{1}",
        "k=v/%41",
    ]
    paths += [
        "a@/@b",
        "@@c",
        f"{'統' * 300}.csv",
        f"x/{'.' * 700}/y",
        f"{'統' * 3000}.csv",
    ]
    files = [stored(path, path.encode() + b"\n\xff") for path in paths]
    folder = extract_archive(
        create_df(spark, "stored_files", files), str(tmp_path / "in side")
    )
    actual = read_folder(spark, folder).select("file_path", "content")
    expected = [(file["file_path"], file["content"]) for file in files]
    assert_same_rows(actual.collect(), expected)
    assert_same_rows(read_files_by_path(actual, folder).collect(), expected)
    assert read_folder(spark, folder, "*.csv").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["in side"]
    assert not list(tmp_path.rglob("*.part"))


def test_export_round_trips_special_characters(spark, tmp_path):
    countries = (None, "", "a/b", "007", "日本", "Республика Корея", "Республика Конго")
    labels = [{"country": country, "description": 'é "x"\n/'} for country in countries]
    payloads = parse_envelopes(
        create_df(
            spark,
            "raw_api",
            [payload({"n": 1.0, "odd": [None]}, **meta) for meta in labels],
        )
    )
    registry = create_df(
        spark,
        "file_registry",
        [
            make_registry_row(
                "a.csv", etag='W/"1"', unit="", load_at=utc(1969, 1, 1, 0, 0, 0, 7)
            )
        ],
    )
    write_export(payloads, registry, str(tmp_path / "export"))
    records = read_export(spark, str(tmp_path / "export"))
    assert len(list(tmp_path.glob("export/country_folder=*"))) == len(
        {*countries, "xa"}
    )
    columns = ("id", "country", "description", "payload", "load_at")
    assert_same_table(
        records.filter("store = 'api'").select(*columns).toArrow(),
        payloads.select(*columns).toArrow(),
    )
    assert_same_table(
        records.filter("store = 'file'").select(*registry.columns).toArrow(),
        registry.toArrow(),
    )
