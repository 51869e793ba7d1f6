"""Tests for CSV ingestion, including line numbering and rejected lines and files."""

import gzip
from datetime import date

from larder.plans.csv_load import load_csv
from larder.sources.csv_files import read_csv_lines
from larder.sources.feeds import ITEM_LOGS, PROMOS
from larder.tables import rejected_files_table, rejected_lines_table
from tests.support.compare import sorted_tuples

HEADER = ",".join(PROMOS.fields).upper()


def test_line_numbers_are_sequential_across_file_splits(spark, setting, tmp_path):
    lines = [f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 602)]
    (tmp_path / "promos.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "promos_2.csv.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    (tmp_path / "item_logs.csv").write_text("another feed")
    setting("spark.sql.files.maxPartitionBytes", 500)
    expected = [
        ("promos.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    expected += [("promos_2.csv.gz", 1, "first"), ("promos_2.csv.gz", 2, "second")]
    assert sorted_tuples(read_csv_lines(spark, str(tmp_path), PROMOS)) == expected


def test_every_line_is_loaded_or_rejected_with_reason(spark, warehouse, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        HEADER,
        '2024-01-01,"2024-01-07"," a ""b"", c\\",,-05',
        ',"",,,',
        "",
        "2024-01-01,2024-01-07,a,discount",
        '2024-01-01,2024-01-07,a"b,discount,5',
        '2024-01-01,2024-01-07,a,discount,5,"',
        "2024-01-01,2024-02-30,a,discount,five",
        "2024-01-01,2024-01-07,a,discount,2147483648",
    ]
    (tmp_path / "promos.csv").write_text("\n".join(lines))
    (tmp_path / "promos_renamed.csv").write_text(f"{HEADER}_2\n{lines[1]}")

    loaded_df = load_csv(
        warehouse, PROMOS, read_csv_lines(spark, str(tmp_path), PROMOS)
    )
    assert sorted_tuples(loaded_df) == [
        ("promos.csv", 2, date(2024, 1, 1), date(2024, 1, 7), ' a "b", c\\', None, -5),
        ("promos.csv", 3, None, None, None, None, None),
    ]
    assert sorted_tuples(
        warehouse.read(rejected_lines_table(PROMOS)), "line_no", "reason", "bad_column"
    ) == [
        (2, "header", None),
        (4, "shape", None),
        (5, "shape", None),
        (6, "shape", None),
        (7, "shape", None),
        (8, "type", "promo_end_date"),
        (9, "type", "discount_in_percentage"),
    ]


def test_rejected_files_are_recorded_even_without_data_rows(spark, warehouse, tmp_path):
    (tmp_path / "promos_good.csv").write_text(HEADER.lower())
    (tmp_path / "promos_renamed.csv").write_text(HEADER.replace("ITEM_KEY", "SKU"))
    (tmp_path / "promos_swapped.csv").write_text(",".join(reversed(PROMOS.fields)))
    load_csv(warehouse, PROMOS, read_csv_lines(spark, str(tmp_path), PROMOS))
    assert sorted_tuples(warehouse.read(rejected_files_table(PROMOS))) == [
        ("promos_renamed.csv", "column_names", "item_key", "sku", 0),
        ("promos_swapped.csv", "column_order", "", "", 0),
    ]


def test_large_quoted_field_is_not_truncated(spark, warehouse, tmp_path):
    payload = '"ü",' * 200_000
    escaped = payload.replace('"', '""')
    text = f'{",".join(ITEM_LOGS.fields)}\n1,a,now,"{escaped}"'
    (tmp_path / "item_logs.csv").write_text(text, encoding="utf-8")
    loaded_df = load_csv(
        warehouse, ITEM_LOGS, read_csv_lines(spark, str(tmp_path), ITEM_LOGS)
    )
    assert sorted_tuples(loaded_df, "payload") == [(payload,)]
