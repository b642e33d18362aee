"""Readers and writers: CSV, JSON and text round trips, SQL over products, top rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from caudal.operators.popularity import top_rows
from caudal.sources import tables
from caudal.sources.text_lines import read_text_lines


def test_ratings_csv_round_trip(spark, scratch):
    # Made-up rating export lines.
    lines = ["u1,0000107715,5.0,1388534400", "u2,B0X,3.0,0"]
    path = f"{scratch}/ratings.csv"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = tables.read_ratings_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("u1", "0000107715", 5.0, dt.datetime(2014, 1, 1)),
                                        ("u2", "B0X", 3.0, dt.datetime(1970, 1, 1))]


def test_ratings_csv_keeps_empty_strings(spark, scratch):
    # Made-up export lines: quoted empty ids, a quoted comma, missing rating and time.
    path = f"{scratch}/ratings.csv"
    with open(path, "w") as f:
        f.write('"",i1,5.0,10\nu2,i2,,\n"u,3",i3,4.0,20\nu4,"",1.0,30\n')
    got = [tuple(r) for r in tables.read_ratings_csv(spark, path).orderBy("item_id").collect()]
    assert [g[:3] for g in got] == [("u4", "", 1.0), ("", "i1", 5.0), ("u2", "i2", None), ("u,3", "i3", 4.0)]
    assert got[2][3] is None


def test_products_json_and_sql(spark, scratch):
    # Made-up metadata records.
    recs = [{"asin": "A", "categories": [["Games", "PC"]], "description": "d"},
            {"asin": "B", "categories": None, "title": "t"}]
    path = f"{scratch}/meta.json"
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(r) for r in recs))
    products = tables.read_products_json(spark, path)
    assert products.columns[0] == "item_id"
    got = tables.products_sql(spark, products,
                              "SELECT item_id, categories FROM products WHERE categories IS NOT NULL")
    assert [tuple(r) for r in got.collect()] == [("A", [["Games", "PC"]])]


def test_text_lines_and_table_writer(spark, scratch):
    path = f"{scratch}/lines.txt"
    with open(path, "w") as f:
        f.write("{'a': 1}\nno colon\n")
    lines = read_text_lines(spark, path, f"{scratch}/lines")
    assert [r.value for r in lines.collect()] == ["{'a': 1}", "no colon"]
    tables.write_table(lines.select("value"), f"{scratch}/out", fmt="json")
    assert spark.read.json(f"{scratch}/out").count() == 2


def test_top_rows(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5)], "item_id string, n_ratings bigint")
    got = top_rows(df, [F.desc("n_ratings"), F.asc("item_id")], 2).collect()
    assert [r.item_id for r in got] == ["c", "a"]
