"""Tests that worksheets are joined per page and their cells are never broadcast."""

from tests.made_up import make_registry_row, sheet, write_tables
from tests.meters import get_executed_plan, get_shuffle_keys
from tidemark.operators.worksheets import tag_cells_with_format, parse_worksheets
from tidemark.sources.tables import read_table


def test_stored_cells_are_not_broadcast_even_for_small_files(spark, tmp_path):
    values_by_year = {
        str(year): str(year * 2) if year % 7 else None for year in range(1800, 2000)
    }
    cells = sheet(
        "a.xls",
        [["", "TEA"], *([year, value or ""] for year, value in values_by_year.items())],
    )
    registry = [
        make_registry_row("a.xls", code_name=code, frequency="annual")
        for code in ("TEA", "ABSENT")
    ]
    folder = write_tables(tmp_path, sheet_cells=cells, file_registry=registry)
    points_df = parse_worksheets(
        read_table(spark, folder, "file_registry"),
        tag_cells_with_format(read_table(spark, folder, "sheet_cells"), ".xls"),
    )
    assert "Broadcast" not in get_executed_plan(points_df.select("raw_period"))
    assert not any("pos" in keys for keys in get_shuffle_keys(points_df))
    actual = points_df.select("raw_period", "raw_value").collect()
    assert len(actual) == 201 and dict(actual) == {**values_by_year, None: None}
