"""Parsing of raw product-metadata lines written as loose JSON objects.

A line parses when the whole line is one JSON object whose strings may use
single or double quotes, with JSON escapes only. Python-style ``u'...'``
prefixes, other escapes (``\\xa0``, ``\\'``), cut-short and empty lines do
not parse, nor does a line holding anything after its object.

Parsing uses Spark's JSON reader. Each line is followed by an end marker, wrapped
in ``[...]`` and read as an array of objects whose fields are variants: a line is
one object exactly when that array is the object and the marker, and a malformed
line gives null instead of failing the job. The variant keeps each field's JSON type, so a
field of another type (a numeric ``title``, a quoted ``price``) becomes null
rather than being converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["asin", "title", "price", "categories", "description"]

# An object put after each line. The reader stops at the first closing bracket, so
# only a line that is one whole object leaves this one in second place.
END_FIELD = "end_of_line"
END = f', {{"{END_FIELD}": 1}}'

OBJECTS_SCHEMA = "array<struct<" + ", ".join(f"{name}: variant" for name in [*FIELDS, END_FIELD]) + ">>"

JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}

# a quote escaped by an odd run of backslashes: not a JSON escape, although the
# reader accepts it once single quotes are allowed
ESCAPED_QUOTE = r"(^|[^\\])(\\\\)*\\'"

# variant types of a list of lists of strings (VOID: empty lists and nulls)
CATEGORIES_TYPES = r"^ARRAY<(VOID|ARRAY<(STRING|VOID)>)>$"


def _string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return F.when(t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL"), F.variant_get(v, "$", "double"))


def _categories(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).rlike(CATEGORIES_TYPES), F.variant_get(v, "$", "array<array<string>>"))


def parse_metadata(lines: DataFrame) -> DataFrame:
    """Add ``parsed`` (true when the line is one loose-JSON object) and the fields."""
    objects = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(END + "]")), OBJECTS_SCHEMA, JSON_OPTIONS)
    ends = F.get("_objects", F.lit(1))[END_FIELD].isNotNull()
    one_object = (F.coalesce((F.size("_objects") == 2) & ends, F.lit(False))
                  & ~F.col("value").rlike(ESCAPED_QUOTE) & ~F.col("value").contains(END_FIELD))
    field = lambda name: F.when(F.col("parsed"), F.get("_objects", 0)[name])
    return (lines.withColumn("_objects", objects)
            .withColumn("parsed", one_object)
            .select("file_name", "line_no", "value", "parsed",
                    _string(field("asin")).alias("item_id"), _string(field("title")).alias("title"),
                    _number(field("price")).alias("price"), _categories(field("categories")).alias("categories"),
                    _string(field("description")).alias("description")))


def parsed_records(parsed: DataFrame) -> DataFrame:
    """Parsed lines with an ``asin``: ``(file_name, line_no, item_id, title, price, categories, description)``."""
    return parsed.where(F.col("parsed") & F.col("item_id").isNotNull()).select(
        "file_name", "line_no", "item_id", "title", "price", "categories", "description")


def unparsed_lines(parsed: DataFrame) -> DataFrame:
    """Lines that do not parse: ``(file_name, line_no, value)``."""
    return parsed.where(~F.col("parsed")).select("file_name", "line_no", "value")
