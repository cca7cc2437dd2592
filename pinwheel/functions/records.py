"""JSON post records: decode, parse permissively, validate strictly, encode.

Parsing goes through Spark's ``VARIANT`` type: ``try_parse_json`` accepts exactly one JSON document (trailing text,
truncation and broken syntax give NULL), and the type of each field can be inspected before it is read, which
``from_json`` cannot do. Everything stays in built-in expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinwheel.functions.text import _col
from pinwheel.schema import INTEGER_FIELDS, RAW_FIELDS

# Variant types that hold a JSON integer.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A JSON object's text starts with '{' and ends with '}', apart from JSON white space.
_OBJECT_START = r"^[ \t\n\r]*\{"
_OBJECT_END = r"\}[ \t\n\r]*\z"
# Options under which Spark's JSON reader takes JSON only.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# An optionally signed integer with optional surrounding white space, as the ingest model accepts in a string.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A number in scientific notation.
_SCIENTIFIC = r"^-?[0-9]+[.]?[0-9]*E-?[0-9]+$"
# Name under which a body that is not one JSON object is reported.
ROOT_ERROR = "__root__"


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text as UTF-8, each invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def json_object(text: Column | str) -> Column:
    """The text parsed as a VARIANT when it is exactly one JSON object, else NULL.

    ``try_parse_json`` stops after the first complete value and ignores what follows. The text is therefore parsed as
    the first of two array elements, the second of which is a hash of the text: whatever stands after the object
    breaks the array or keeps the hash from being its second and last element. An object that names a field twice isn't
    taken as JSON. The text must also start with '{' and end with '}', apart from JSON white space.
    """
    t = _col(text)
    end = F.xxhash64(t).cast("string")
    array = F.concat(F.lit("["), t, F.lit(',"'), end, F.lit('"]'))
    items = F.try_variant_get(F.try_parse_json(array), "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "string") == end)
    return F.when(t.rlike(_OBJECT_START) & t.rlike(_OBJECT_END) & whole, F.get(items, 0))


def text_values(text: Column | str, fields: list[str] = RAW_FIELDS) -> Column:
    """A struct of the named fields of a JSON object's text, each as text: strings as they are, null as NULL, and
    numbers, arrays and objects as written, without white space."""
    return F.from_json(_col(text), ", ".join(f"`{f}` string" for f in fields))


def field_type(obj: Column, name: str) -> Column:
    """Type name of field ``name`` in a parsed object ('STRING', 'BIGINT', 'VOID' for JSON null, ...); NULL if absent."""
    return F.schema_of_variant(F.variant_get(obj, "$." + name, "variant"))


def whole_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object, in which names may repeat; else false, also for NULL.

    As in ``json_object``, a hash that follows the text in an array shows whether anything else stands there.
    """
    t = _col(text)
    end = F.xxhash64(t).cast("string")
    items = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), end, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce(t.rlike(_OBJECT_START) & (F.size(items) == 2) & (F.get(items, 1) == end), F.lit(False))


def top_level_fields(text: Column | str) -> Column:
    """Each top-level name of a JSON object with its value as a VARIANT and as text, in order, repeated names included.

    NULL if an object inside a value repeats a name, which VARIANT can't hold.
    """
    values, texts = (F.from_json(_col(text), f"map<string,{t}>", _STRICT) for t in ("variant", "string"))
    return F.arrays_zip(
        F.map_keys(texts).alias("name"), F.map_values(values).alias("value"), F.map_values(texts).alias("text")
    )


def json_type(value: Column, text: Column) -> Column:
    """JSON type of a field from ``top_level_fields``; a number without fraction and exponent is an 'integer'."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == "VOID", "null")
        .when(t.isin("STRING", "BOOLEAN"), F.lower(t))
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .when(text.rlike(r"^-?[0-9]+\z"), "integer")
        .otherwise("number")
    )


def _is_integer(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES)


def _is_fraction(t: Column) -> Column:
    return t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def _written(obj: Column, name: str, raw: Column) -> Column:
    """The text ``raw`` of a field from ``text_values``, with a small or large number in plain decimal digits."""
    plain = raw.rlike(_SCIENTIFIC) & field_type(obj, name).startswith("DECIMAL")
    return F.when(plain, F.try_variant_get(obj, "$." + name, "string")).otherwise(raw)


def parse_raw_post(text: Column | str, integer_type: str = "int") -> Column:
    """Parse JSON text permissively into the 11-field raw post struct; see ``post_from_object``."""
    obj = json_object(text)
    return post_from_object(obj, text_values(text), integer_type)


def post_from_object(
    obj: Column | str, texts: Column | str, integer_type: str = "int", fields: list[str] = RAW_FIELDS
) -> Column:
    """Read ``fields`` of the raw post permissively from a parsed object (``json_object``) and its ``text_values``.

    A field is found by its exact, case-sensitive name; extra fields are ignored and missing ones are NULL. Text
    fields take a JSON string as is and any other value as its JSON text (``true`` gives 'true', ``12`` gives '12',
    arrays and objects as written, without white space); JSON null gives NULL. ``index`` and ``downloaded`` take JSON
    integers that fit ``integer_type`` and are NULL otherwise (quoted, fractional, boolean or too large), for that field
    only. NULL text, or text that is not exactly one JSON object, gives a struct with every field NULL.
    ``pinwheel.operators.cleaning.parse_posts`` applies it to a DataFrame so that later filters do not re-parse.
    """
    obj, texts = _col(obj), _col(texts)
    values = []
    for name in fields:
        if name in INTEGER_FIELDS:
            value = F.when(_is_integer(field_type(obj, name)), F.try_variant_get(obj, "$." + name, integer_type))
        else:
            value = F.when(obj.isNotNull(), _written(obj, name, texts[name]))
        values.append(value.alias(name))
    return F.struct(*values)


def _coerced_text(obj: Column, name: str, t: Column, raw: Column) -> Column:
    return F.when((t == "STRING") | _is_integer(t) | _is_fraction(t), _written(obj, name, raw)).when(
        t == "BOOLEAN", F.initcap(raw)
    )


def _coerced_integer(obj: Column, name: str, t: Column) -> Column:
    path = "$." + name
    text = F.try_variant_get(obj, path, "string")
    return (
        F.when(_is_integer(t), F.try_variant_get(obj, path, "bigint"))
        .when(t.startswith("DECIMAL"), F.regexp_extract(text, "^-?[0-9]+", 0).try_cast("bigint"))
        .when(t.isin("DOUBLE", "FLOAT"), F.try_variant_get(obj, path, "double").try_cast("bigint"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(obj, path, "boolean"), 1).otherwise(0).cast("bigint"))
        .when((t == "STRING") & text.rlike(_INTEGER_TEXT), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("bigint"))
    )


def coerced_value(obj: Column, name: str, t: Column, raw: Column) -> Column:
    """Field ``name`` of a parsed body under the strict post model's scalar coercions; NULL when it fails.

    ``t`` is the field's type (``field_type``) and ``raw`` its text (``text_values``). Text fields accept strings as they
    are, numbers as their decimal text and booleans as 'True'/'False'; ``index`` and ``downloaded`` accept integers,
    numbers truncated toward zero, booleans as 1/0 and strings holding an optionally signed integer. Null, arrays and
    objects fail.
    """
    return _coerced_integer(obj, name, t) if name in INTEGER_FIELDS else _coerced_text(obj, name, t, raw)


def encode_json(*columns: str, keep_nulls: bool = False) -> Column:
    """Pack columns into one JSON object text; NULL fields are written as null when ``keep_nulls``."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[F.col(c) for c in columns]), options)
