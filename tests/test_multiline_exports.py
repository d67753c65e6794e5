"""CSV files with line breaks inside quoted fields are cut into the records that Python's csv module finds."""

from __future__ import annotations

import csv
import io
import random
import re

from caddie.plans.loading import RawSalesTable, load_multiline_exports
from caddie.schema import RAW_NAMES

# Made up for the test: what stands in a field next to plain words.
ODD = ["\n", "\r\n", "\r", '"', ",", "\n\n", '"\n"', "é", " "]


def export(rng: random.Random, rows: int) -> str:
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(["a", "b"])
    for i in range(rows):
        writer.writerow([str(i), "".join(rng.choice(["x", *ODD]) for _ in range(rng.choice([3, 9, 900])))])
    return out.getvalue()


def test_multiline_records_load_once(spark, tmp_path):
    """A label keeps its line breaks, a record with a bad number is quarantined whole, carriage returns end records."""
    record = lambda **values: ",".join(values.get(name, "") for name in RAW_NAMES)
    good = record(order_number="7", customer_address='" 1\r\nRoad, ""A"" \n"', product_label='"Oat\nmilk\r"')
    bad = record(order_number="x", product_label='"Oat\nmilk"')
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join([record(), good, "", bad]) + "\r" + good + "\r\n", newline="")
    for _ in range(2):
        rows = load_multiline_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
        assert [(r.order_number, r.customer_address, r.product_label) for r in rows] == [(7, ' 1\r\nRoad, "A" \n', "Oat\nmilk\r")] * 2
    raw = RawSalesTable(spark, str(tmp_path / "out"))
    assert [r.line for r in raw.quarantine().collect()] == [bad]
    assert raw.read().where("load_timestamp IS NOT NULL").count() == 2
