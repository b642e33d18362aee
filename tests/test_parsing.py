"""Delivered rating lines and raw metadata lines."""

from __future__ import annotations

import datetime as dt

from caudal.sources import metadata_lines, rating_lines

LINES_SCHEMA = "file_name string, line_no bigint, value string"

# Made-up delivered lines covering each rule.
LINES = [
    ("f", 1, "user,item,rating,time"),
    ("f", 2, "u1,i1,4.0,1406160000"),
    ("f", 3, "u1,i1,4.0,1406160000\r"),
    ("f", 4, ""),
    ("f", 5, "\r"),
    ("f", 6, ' "u2" , "i2" , "5" ,1406160000'),
    ("f", 7, "u3,i3,4,0,1406160000"),
    ("f", 8, "u3,i3,4.0"),
    ("f", 9, ",i3,4.0,1406160000"),
    ("f", 10, "u4,i4,five,1406160000"),
    ("f", 11, "u4,i4,6,1406160000"),
    ("f", 12, "u4,i4,4.5,2014-08-04"),
    ("f", 13, "u4,i4,3,1406160000000"),
    ("f", 14, "u5,i5,.5,1"),
    ("f", 15, "u5,i5,1.,0"),
    ("f", 16, "u6,i6,5,1406160000\r\r"),
]


def test_rating_line_rules(spark):
    parsed = rating_lines.parse_lines(spark.createDataFrame(LINES, LINES_SCHEMA))
    accepted = {r.line_no: r for r in rating_lines.accepted_lines(parsed).collect()}
    rejected = {r.line_no: r.reason for r in rating_lines.rejected_lines(parsed).collect()}
    assert set(accepted) == {2, 3, 6, 15}
    assert accepted[6].user_id == "u2" and accepted[6].item_id == "i2" and accepted[6].rating == 5.0
    assert accepted[2].rated_at == dt.datetime(2014, 7, 24)
    assert accepted[15].rated_at == dt.datetime(1970, 1, 1)
    assert rejected == {7: "field_count", 8: "field_count", 9: "missing_id", 10: "bad_rating",
                        11: "bad_rating", 12: "bad_time", 13: "bad_time", 14: "bad_rating", 16: "bad_time"}


# Made-up raw metadata lines.
META = [
    ("m", 1, "{'asin': 'A1', 'title': 'T', 'price': 2.5, 'categories': [['PC', 'Games']], 'description': 'Note: x'}"),
    ("m", 2, '{"asin": "A2", "title": "Collector\'s"}'),
    ("m", 3, "{u'asin': u'A3'}"),
    ("m", 4, "{'asin': 'A4', 'title': 'cut"),
    ("m", 5, ""),
    ("m", 6, "{'asin': 'A6', 'description': 'bad \\xa0 escape'}"),
    ("m", 7, "{'title': 'no id'}"),
]


def test_metadata_parsing(spark):
    parsed = metadata_lines.parse_metadata(spark.createDataFrame(META, LINES_SCHEMA))
    records = {r.line_no: r for r in metadata_lines.parsed_records(parsed).collect()}
    unparsed = {r.line_no for r in metadata_lines.unparsed_lines(parsed).collect()}
    assert set(records) == {1, 2}
    assert records[1].categories == [["PC", "Games"]] and records[1].price == 2.5
    assert records[1].description == "Note: x"
    assert records[2].title == "Collector's"
    assert unparsed == {3, 4, 5, 6}


# Made-up metadata lines with fields of other types and lines that are not one object.
ODD_META = [
    ("m", 1, '{"asin": "B1", "title": 12, "price": "9.5", "description": ["x"], "categories": "c"}'),
    ("m", 2, '{"asin": 7, "title": "t"}'),
    ("m", 3, "{'asin': 'B3', 'price': 12}, {'asin': 'B3b'}"),
    ("m", 4, "{'asin': 'B4'} trailing"),
    ("m", 5, "[1, 2]"),
    ("m", 6, "{'asin': 'B6', 'title': 'it\\'s'}"),
    ("m", 7, "{'asin': 'B7', 'title': 'back\\\\', 'price': 3, 'categories': [['a', 1]]}"),
    ("m", 8, "  {'asin': 'B8', 'categories': [[], ['a']], 'title': null, 'price': 1.25}  "),
    ("m", 9, '{"asin": "B9", "title": "caf\\u00e9", "other": {"k": [1, {"z": true}]}}'),
    ("m", 10, "{}"),
]


def test_metadata_fields_of_other_types_are_null(spark):
    parsed = metadata_lines.parse_metadata(spark.createDataFrame(ODD_META, LINES_SCHEMA))
    records = {r.line_no: r for r in metadata_lines.parsed_records(parsed).collect()}
    unparsed = {r.line_no for r in metadata_lines.unparsed_lines(parsed).collect()}
    assert unparsed == {3, 4, 5, 6}
    # line 2 parses but its asin is a number, line 10 has none: neither is a record
    assert set(records) == {1, 7, 8, 9}
    r = records[1]
    assert (r.item_id, r.title, r.price, r.description, r.categories) == ("B1", None, None, None, None)
    assert records[7].title == "back\\" and records[7].price == 3.0 and records[7].categories is None
    assert records[8].categories == [[], ["a"]] and records[8].title is None and records[8].price == 1.25
    assert records[9].title == "caf\u00e9"


def test_metadata_line_with_trailing_text_does_not_parse(spark):
    from caudal.sources.metadata_lines import parse_metadata

    # Made up for this test: only the first line is one whole object.
    lines = ["{'asin': 'A'}", "{'asin': 'A'}] junk", "{'asin': 'A'}, {'asin': 'B'}", "{'asin': 'A'}, {'end_of_line': 1}] junk", ""]
    frame = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    assert [r.parsed for r in parse_metadata(frame).orderBy("line_no").collect()] == [True, False, False, False, False]
