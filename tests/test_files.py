import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adrank import schemas
from adrank.sources import csvfiles
from adrank.sources.logs import (distinct_advertisers, read_ads_views_csv, read_advertiser_csv,
                                 read_csv_text, typed_ads_views)


def write_text(path, text, newline="\n"):
    with open(path, "w", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_advertiser_list_reads_exact_text_with_lf_or_crlf(spark, scratch, newline):
    path = write_text(f"{scratch}/ids.csv", "advertiser_id\nABC\nabc\n007\nNA\nABC \nABC\n", newline)
    got = sorted(r.advertiser_id for r in distinct_advertisers(read_advertiser_csv(spark, path)).collect())
    assert got == ["007", "ABC", "ABC ", "NA", "abc"]


def test_header_only_list_gives_no_rows(spark, scratch):
    path = write_text(f"{scratch}/ids.csv", "advertiser_id\n")
    assert read_advertiser_csv(spark, path).count() == 0


def test_csv_columns_bind_by_name(spark, scratch):
    path = write_text(f"{scratch}/ads.csv",
                      "date,type,extra,product_id,seq,advertiser_id\n2024-05-02,click,x,p1,7,A\n")
    raw = read_csv_text(spark, path, ["seq", "advertiser_id", "product_id", "type", "date"])
    row = typed_ads_views(raw).first()
    assert (row.seq, row.advertiser_id, row.product_id, row.type, row.date) == (
        7, "A", "p1", "click", dt.date(2024, 5, 2))


def test_malformed_csv_date_raises(spark, scratch):
    path = write_text(f"{scratch}/ads.csv", "seq,advertiser_id,product_id,type,date\n1,A,p1,click,05/02/2024\n")
    raw = read_csv_text(spark, path, ["seq", "advertiser_id", "product_id", "type", "date"])
    with pytest.raises(Exception, match="date text is not a date"):
        typed_ads_views(raw).collect()


def test_missing_csv_column_is_reported(spark, scratch):
    path = write_text(f"{scratch}/ids.csv", "id\nA\n")
    with pytest.raises(ValueError, match="missing columns"):
        read_advertiser_csv(spark, path)


def _ranking(spark, rows):
    return spark.createDataFrame(rows, schemas.TOP_PRODUCT_TABLE)


def test_snapshot_is_overwritten_and_keeps_spaces(spark, scratch):
    path = f"{scratch}/latest"
    csvfiles.write_snapshot(_ranking(spark, [("A", "p1", dt.date(2024, 5, 1), 3)]), path)
    csvfiles.write_snapshot(_ranking(spark, [("A", " p2 ", dt.date(2024, 5, 2), 4),
                                             ("B", "", dt.date(2024, 5, 2), 1),
                                             ("B", None, dt.date(2024, 5, 2), 1)]), path)
    got = csvfiles.read_typed(spark, path, schemas.TOP_PRODUCT_TABLE).collect()
    assert sorted((r.product_id is None, r.product_id or "", str(r.date), r["count"]) for r in got) == [
        (False, "", "2024-05-02", 1), (False, " p2 ", "2024-05-02", 4), (True, "", "2024-05-02", 1)]


def test_append_history_keeps_earlier_runs_and_skips_headers(spark, scratch):
    path = f"{scratch}/history"
    for day in (1, 2, 3):
        csvfiles.append_history(_ranking(spark, [("A", "p1", dt.date(2024, 5, day), day)]), path)
    got = csvfiles.read_typed(spark, path, schemas.TOP_PRODUCT_TABLE)
    assert sorted(r["count"] for r in got.collect()) == [1, 2, 3]
    first_lines = {open(f).readline().strip() for f in glob.glob(f"{path}/part-*.csv") if os.path.getsize(f)}
    assert first_lines == {"advertiser_id,product_id,date,count"}


def test_export_is_sorted_across_part_files(spark, scratch):
    path = f"{scratch}/report"
    rows = [(f"A{i % 13:02d}", f"p{i % 7}", dt.date(2024, 5, 1 + i % 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, schemas.TOP_PRODUCT_TABLE).repartition(6)
    keys = ["advertiser_id", "product_id", "date"]
    # Keep several sort ranges: adaptive execution would merge this small input into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        csvfiles.export_sorted(df, path, ["advertiser_id", "product_id", "date", "count"],
                               [F.asc_nulls_last(c) for c in keys])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(glob.glob(f"{path}/part-*.csv"))
    assert len(parts) > 1
    frame = pd.concat([pd.read_csv(p, dtype=str) for p in parts if os.path.getsize(p)])
    assert list(frame.columns) == ["advertiser_id", "product_id", "date", "count"]
    order = list(zip(frame.advertiser_id, frame.product_id, frame.date))
    assert order == sorted(order) and len(order) == 500


def test_ad_log_csv_round_trip_keeps_exact_text(spark, scratch):
    rows = [(1, "A", "p1", "impression ", "2024-05-01"), (2, "A", None, "", "2024-05-01 10:00:00"),
            (3, "a", " p2", None, None), (4, "A", "p,3", 'say "hi"', "2024-05-02T01:02:03.000001")]
    path = f"{scratch}/ads_csv"
    (spark.createDataFrame(rows, schemas.RAW_ADS_VIEWS).select("date", "type", "product_id", "seq", "advertiser_id")
     .write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    got = sorted(tuple(r) for r in read_ads_views_csv(spark, path).collect())
    assert got == [(1, "A", "p1", "impression ", dt.date(2024, 5, 1)), (2, "A", None, "", dt.date(2024, 5, 1)),
                   (3, "a", " p2", None, None), (4, "A", "p,3", 'say "hi"', dt.date(2024, 5, 2))]


def test_csv_keeps_quotes_backslashes_and_line_breaks(spark, scratch):
    """Made-up ids with everything that CSV treats specially."""
    ids = ['a"b', '"', "a,b", "line\nbreak", "line\r\nbreak", "back\\", 'back\\"quote', " padded ", "", None, "NA", "007"]
    rows = [(i, f"p{n}", dt.date(2024, 5, 1), n) for n, i in enumerate(ids)]
    path = f"{scratch}/odd"
    csvfiles.write_snapshot(_ranking(spark, rows), path)
    got = csvfiles.read_typed(spark, path, schemas.TOP_PRODUCT_TABLE).collect()
    assert sorted(map(tuple, got), key=lambda r: r[3]) == rows
