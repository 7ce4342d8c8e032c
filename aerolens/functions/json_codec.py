"""Reading JSON bodies into typed fields and writing them back.

Decoding follows one strict rule: a body is either exactly one JSON object
(surrounding JSON white space allowed) or it gives six nulls. Inside an object
each field is typed on its own: a missing, null or ill-typed field is null
while the others keep their values. Integers are valid doubles and the JSON
string "NaN" is NaN.

Spark's ``from_json`` already gives per-field results and one row per input;
the guards below close the places where its parser is more lenient than
strict JSON (single quotes, trailing text after the object, a byte-order mark,
bare NaN/Infinity tokens and quoted infinities). The guards that need a regular
expression only run for the rare bodies that contain such a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import DOUBLE_FIELDS, READING, READING_FIELDS

# JSON's four white-space characters (RFC 8259): space, tab, line feed, carriage return.
JSON_WS = " \t\n\r"

_PARSE_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
_INF = float("inf")
# A body is parsed as the only item of an array with a closing mark after it, so
# that text after an object makes a second item or hides the mark.
_WRAPPED = T.StructType([T.StructField("b", T.ArrayType(READING)), T.StructField("e", T.IntegerType())])
# A bare non-finite number token (not valid JSON): after a colon, comma or
# bracket and before a comma, brace or bracket, so text inside a string such as
# "x,NaN" does not match.
# Text after an object can close the array and write its own members beside it.
# Such text has a bracket before a comma, and gives the wrapper more than two members.
_CLOSED_ARRAY = r"\][ \t\n\r]*,"
_BARE_NON_FINITE = r"[:,\[][ \t\n\r]*[-+]?(NaN|Infinity|INF)[ \t\n\r]*[,}\]]"


def message_text(value: Column) -> Column:
    """A message's bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text (such lines hold no reading)."""
    return F.btrim(text, F.lit(JSON_WS)) == F.lit("")


def _one_object(text: Column) -> Column:
    body = F.btrim(text, F.lit(JSON_WS))
    return body.startswith("{") & body.endswith("}")


def decode_json(df: DataFrame, text: Column, keep: list[str | Column], valid_as: str | None = None) -> DataFrame:
    """Decode ``text`` into the six reading columns, keeping ``keep`` in front.

    ``valid_as`` names a further column that says whether the text is one JSON object.

    Two one-element ``inline`` generators fence the work. Catalyst does not
    push a later filter (say the alert rule) below a generator, so the body is
    parsed once per row (first fence) and the validity test is computed once
    per row and the typed fields are materialised (second fence) instead of
    being re-derived inside every pushed-down predicate that mentions them.
    """
    wrapped = F.concat(F.lit('{"b":['), text, F.lit('],"e":1}'))
    members = F.size(F.json_object_keys(wrapped))
    parsed_struct = F.struct(
        text.alias("__text"),
        F.from_json(wrapped, _WRAPPED, _PARSE_OPTIONS).alias("__json"),
        (_one_object(text) & F.when(text.rlike(_CLOSED_ARRAY), members == 2).otherwise(True)).alias("__object"),
    )
    parsed = df.select(*keep, F.inline(F.array(parsed_struct)))
    kept = [c for c in parsed.columns if c not in ("__text", "__json", "__object")]
    t = F.col("__text")
    j = F.get("__json.b", F.lit(0))
    raw = {f: j[f] for f in READING_FIELDS}
    # A row is one strict JSON object (checked next to the parse) holding no
    # bare NaN/Infinity token anywhere; the regular expression only runs on
    # the rare bodies that contain such a word at all.
    maybe_token = t.contains("NaN") | t.contains("Inf") | t.contains("INF")
    single = F.coalesce((F.size("__json.b") == 1) & (F.col("__json.e") == 1), F.lit(False))
    valid = F.col("__object") & single & ~F.coalesce(maybe_token & t.rlike(_BARE_NON_FINITE), F.lit(False))
    checked = parsed.select(*kept, "__text", "__json", valid.alias("__valid"))
    out = []
    for f in READING_FIELDS:
        v = raw[f]
        if f in DOUBLE_FIELDS:
            # Only the string "NaN" may stand for a number. Quoted infinities and
            # numbers too large for a double have no value that can be written back.
            v = F.when(F.abs(v) == F.lit(_INF), F.lit(None)).otherwise(v)
        out.append(F.when(F.col("__valid"), v).alias(f))
    if valid_as:
        out.append(F.coalesce("__valid", F.lit(False)).alias(valid_as))
    return checked.select(*kept, F.inline(F.array(F.struct(*out))))


def encode_key(id_col: Column) -> Column:
    """Message key: the id as decimal text, null when the id is null."""
    return id_col.cast("string")


def encode_value(cols: list[Column] | None = None) -> Column:
    """Message value: a JSON object of the non-null reading fields, in field order.

    Null fields are left out (``{}`` when none), NaN is written as "NaN" and
    doubles use the shortest round-trip digits (``1.0E-4`` below 0.001).
    """
    cols = cols or [F.col(f) for f in READING_FIELDS]
    return F.to_json(F.struct(*cols))
