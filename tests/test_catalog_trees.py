import yaml

from tests.compare import assert_same_rows
from tests.made_up import write_tables
from tests.plain import query_records
from tidemark.plans.catalog import to_live_catalog, load_catalog
from tidemark.queries import DEFAULT_RUN
from tidemark.queries.catalog import catalog_load_job, catalog_scan
from tidemark.sources.catalog_trees import SETTING_KEYS
from tidemark.sources.warehouse import Warehouse


def reference_catalog_rows(text):
    null_settings = [None] * len(SETTING_KEYS)
    if text is None:
        return [(None, "missing", *null_settings)]
    try:
        return [
            (name, "loaded", *map(settings.get, SETTING_KEYS.values()))
            for name, settings in yaml.safe_load(text).items()
        ]
    except (yaml.YAMLError, AttributeError):
        return [(None, "unreadable", *null_settings)]


def test_sample_trees_match_pyyaml_reference(spark, data_dir, duck):
    files = {
        row["file_path"]: row["content"]
        for row in query_records(duck, "FROM catalog_files")
    }
    expected = []
    for root in [
        path.removesuffix("/catalog.yaml")
        for path in files
        if path.endswith("/catalog.yaml")
    ]:
        rows = [
            (country, category, *row)
            for country, categories in yaml.safe_load(
                files[f"{root}/catalog.yaml"]
            ).items()
            for category in dict.fromkeys(categories)
            for row in reference_catalog_rows(
                files.get(f"{root}/{country}/{category}.yaml")
            )
        ]
        expected += [(root, position, *row) for position, row in enumerate(rows, 1)]
    assert_same_rows(catalog_load_job(spark, data_dir).collect(), expected)
    entries_df = catalog_scan(spark, data_dir).drop("file_path", "valid", "violations")
    assert_same_rows(
        entries_df.collect(),
        [row[:5] + row[6:] for row in expected if row[5] == "loaded"],
    )


def test_loads_hand_edited_tree_and_quarantines_errors(spark, tmp_path):
    valid_entry = "{source: fred, calc: raw, freq: weekly, description: '', start_year: 2020, start_month: 1, owner: me}"
    tree = {
        "catalog.yaml": "no: [price, empty, price, lost, list, broken, none]\nxb:\n",
        "no/price.yaml": f"A: {{unit: old}}\nB: {{start_year: '2020', line_number: 7, table: 1.10}}\nA: {valid_entry}\n",
        "no/empty.yaml": "",
        "no/list.yaml": "A: [1]",
        "no/broken.yaml": 'A: {unit: "open',
        "no/none.yaml": "{}",
        "no/unlisted.yaml": "C: {}",
    }
    for path, text in tree.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text)
    warehouse = Warehouse.scratch(spark)
    catalog_df = load_catalog(warehouse, str(tmp_path), DEFAULT_RUN)
    columns = (
        "position",
        "country",
        "category",
        "indicator",
        "status",
        "start_year",
        "unit",
        "table_name",
        "line_number",
    )
    assert sorted(catalog_df.select(*columns).collect()) == [
        (1, "no", "price", "A", "loaded", 2020, None, None, None),
        (2, "no", "price", "B", "loaded", None, None, "1.10", "7"),
        (3, "no", "empty", None, "unreadable", None, None, None, None),
        (4, "no", "lost", None, "missing", None, None, None, None),
        (5, "no", "list", None, "unreadable", None, None, None, None),
        (6, "no", "broken", None, "unreadable", None, None, None, None),
    ]
    reasons = sorted(row.reason for row in warehouse.read("quarantine").collect())
    assert reasons == [
        "missing",
        "source,calc,freq,description",
        "unreadable",
        "unreadable",
        "unreadable",
    ]
    assert sorted(
        to_live_catalog(catalog_df).select("entry_id", "indicator").collect()
    ) == [(1, "A"), (2, "B")]


def test_yaml_decode_error_does_not_affect_other_files(spark, tmp_path):
    # The malformed settings are synthetic test data.
    tree = {
        "r/catalog.yaml": "xa: [empty_tag, odd_tag, sound]",
        "r/xa/empty_tag.yaml": "A:\n  start_year: !!int\n",
        "r/xa/odd_tag.yaml": "A: !!set [1]",
        "r/xa/sound.yaml": "A: {source: fred}",
    }
    input_dir = write_tables(
        tmp_path,
        catalog_files=[
            {"file_path": path, "content": text} for path, text in tree.items()
        ],
    )
    rows = catalog_load_job(spark, input_dir).orderBy("position").collect()
    assert [row.status for row in rows] == ["unreadable", "unreadable", "loaded"]
