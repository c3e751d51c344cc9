"""Tests for loading CSV files and parsing raw CSV feeds. The malformed lines are synthetic."""

import math
import re
from datetime import datetime

import pytest
from liftwright.plans import loading
from liftwright.sources.feeds import check_cardholders, infer_types
from liftwright.sources.schemas import CARDHOLDERS_SCHEMA, INPUT_SCHEMAS
from liftwright.sources.storage import read_table
from tests.samples import EDGE_CASE_IDS, CARDHOLDER_HEADER, make_feed_rows
from tests.support import collect_by_key, make_input_dataframe, collect_sorted_rows

LINE_BREAKS = ["a\nb", "a\rb", "a\r\nb", "\n"]
TEXTS = [
    *filter(None, EDGE_CASE_IDS),
    *LINE_BREAKS,
    " ",
    "\t",
    '""',
    '"',
    "\\",
    '\\"',
    "null",
    "щ" * 20_000,
]

EXPECTED_REJECTION_REASONS = {
    "a,,,,": None,
    '"a,""b""","2016-02-29 23:59:59","NA","+07"," "': None,
    "a,,,-2147483648,NaN": None,
    "a,,,": "shape",
    "a,,,,,": "shape",
    " ": "shape",
    'a,,,,"F': "shape",
    'a,,,,F"': "shape",
    '"a"b,,,,F': "shape",
    'a,,,, "F"': "shape",
    '"' * 50_001: "shape",
    '"NA",junk,,x,F': "client_id",
    "a,2019-02-29 10:00:00,junk,,F": "first_issue_date",
    "a,0000-01-01 10:00:00,,,F": "first_issue_date",
    "a,,2019-03-01 10:00:60,,F": "first_redeem_date",
    "a,,2019-03-01 10:00:00.5,,F": "first_redeem_date",
    "a,,,2147483648,F": "age",
    "a,,,41 ,F": "age",
    'a,,,"41\n",F': "age",
    "a,,,٤١,F": "age",
}


def test_rejection_reason_is_first_validation_error(spark):
    feed = check_cardholders(
        make_input_dataframe(
            spark,
            "cardholder_feed",
            make_feed_rows([*EXPECTED_REJECTION_REASONS, None, "", CARDHOLDER_HEADER]),
        )
    )
    assert dict(feed.rejected().select("line_text", "reason").collect()) == {
        line: reason for line, reason in EXPECTED_REJECTION_REASONS.items() if reason
    }
    assert [row[2:] for row in collect_sorted_rows(feed.good())] == [
        ("a", None, None, None, None),
        ('a,"b"', datetime(2016, 2, 29, 23, 59, 59), None, 7, " "),
        ("a", None, None, -2147483648, None),
    ]
    assert collect_by_key(feed.latest(), "client_id")["a"].age == -2147483648


def test_single_value_widens_inferred_type(spark):
    feed_df = make_input_dataframe(
        spark,
        "cardholder_feed",
        make_feed_rows(["1,1,1,1,", "-2,,2e3,x,NA", "too,short"]),
    )
    inferred = infer_types(feed_df, CARDHOLDERS_SCHEMA).orderBy("position").collect()
    assert [row.inferred_type for row in inferred] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]


def test_scans_quarantine_exactly_the_rejected_lines(spark, awkward_dir, tmp_path):
    rejected_df = loading.csv_rejected_lines(spark, awkward_dir)
    for job, feed_type in {
        loading.csv_scan_keyed: "cardholder",
        loading.csv_scan_facts: "purchase",
    }.items():
        job(spark, awkward_dir, output_dir=str(tmp_path))
        quarantined_rows = collect_sorted_rows(
            spark.read.parquet(str(tmp_path / f"rejected_{feed_type}_lines"))
        )
        assert quarantined_rows and quarantined_rows == collect_sorted_rows(
            rejected_df.filter(f"feed = '{feed_type}_feed'").drop("feed")
        )


def test_load_csv_inputs_writes_tables_readable_by_downstream_jobs(spark, tmp_path):
    csv_bodies = {
        "cardholders": "1e5,2019-01-02 03:04:05,,41,\n",
        "products": "p,,,,0.0,,,,\nq,,,,-0.0,,,,\nq,,,,nan,,,,\n",
    }
    for name, schema in INPUT_SCHEMAS.items():
        file_name = "clients.csv" if name == "cardholders" else f"{name}.csv"
        (tmp_path / file_name).write_text(
            ",".join(schema.names) + "\n" + csv_bodies.get(name, "")
        )
    output_dir = str(tmp_path / "tables")
    report = collect_by_key(
        loading.load_csv_inputs(spark, str(tmp_path), output_dir=output_dir),
        "table_name",
        "column_name",
    )
    assert len(report) == 31
    assert report["products", "list_price"][2:] == (5, 3, 1, 1)
    assert report["products", "product_id"][2:] == (1, 3, 0, 2)
    assert report["purchases", "store_id"][2:] == (9, 0, 0, 0)
    assert collect_sorted_rows(read_table(spark, output_dir, "cardholders")) == [
        ("1e5", datetime(2019, 1, 2, 3, 4, 5), None, 41, None)
    ]
