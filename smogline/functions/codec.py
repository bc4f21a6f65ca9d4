"""Decoding message payloads and CSV cells, parsing update times, encoding messages.

The wire format is a flat JSON object with 28 fields. Spark's ``from_json`` parses it on
the executors; the few places where its permissive rules differ from the format's
(a quoted ``"NaN"`` in a number field, a bare ``NaN`` in a text field, empty payloads)
are corrected with cheap checks that only run on the affected values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline import schema
from smogline.functions.numeric import INF

CORRUPT_FIELD = "_corrupt_record"

# dd-MM-yyyy HH:mm with two-digit day, month, hour and minute and a four-digit year.
TIME_PATTERN = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
# Optional sign, digits, optional point followed by digits.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# How Spark renders a bare non-numeric JSON number read into a text field.
_BARE_TOKENS_AS_TEXT = ('"NaN"', '"Infinity"', '"-Infinity"')
# Endings of the quoted non-finite numbers Spark's JSON reader accepts in a number field.
_QUOTED_NAN_ENDINGS = ('NaN"',)
_QUOTED_INFINITY_ENDINGS = ('Infinity"', 'INF"', 'Inf"')


def parse_time(text: Column) -> Column:
    """Timestamp of ``dd-MM-yyyy HH:mm`` text read as UTC, or null unless it names a real minute.

    Unpadded parts, seconds, other layouts and impossible dates (31 February) give null.
    The result does not depend on the session time zone.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    # every part of a text that fits the pattern has its place
    ts = F.try_make_timestamp(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), F.lit(0), F.lit("UTC"))
    return F.when(text.rlike(TIME_PATTERN), ts)


# White space removed around number cells: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_number_cell(text: Column) -> Column:
    """A CSV cell as double when, without surrounding white space, it is a plain decimal number."""
    stripped = strip_space(text)
    return F.when(stripped.rlike(PLAIN_NUMBER_PATTERN), stripped.try_cast("double"))


def parse_text_cell(text: Column) -> Column:
    """A CSV text cell kept exactly; an empty cell is null."""
    return F.when(text != "", text)


def _key_then(field: str, after: str) -> str:
    # The field as an object key (after '{' or ','), then the given value start.
    return r'[{,]\s*"' + field + r'"\s*:\s*' + after


def payload_text(value: Column) -> Column:
    """The payload bytes read as UTF-8 text."""
    return value.cast("string")


_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def is_whole_value(text: Column) -> Column:
    """True when the text is one JSON value in valid UTF-8 with nothing after it.

    ``from_json`` stops at the end of the first value, so the text is put inside an object
    whose next field is only reached when the value ends where the text does.
    """
    around = F.concat(F.lit('{"value":'), text, F.lit(',"closed":1}'))
    return F.is_valid_utf8(text) & F.from_json(around, "closed int", _JSON_OPTIONS).getField("closed").isNotNull()


def _may_be_object(text: Column) -> Column:
    """False when something follows the object that the text starts with.

    If the only closing brace is the last character, nothing can; other texts are parsed.
    """
    # trimming goes through all characters, and hardly a text needs it
    last = F.length(F.when(text.endswith("}"), text).otherwise(F.rtrim(text, F.lit(" \t\r\n"))))
    return F.when(F.instr(text, "}") == last, F.is_valid_utf8(text)).otherwise(is_whole_value(text))


def parse_object(text: Column, kind: T.DataType, options: dict[str, str] | None = None) -> Column:
    """``from_json``, but null for a text that is more than one JSON object."""
    return F.when(_may_be_object(text), F.from_json(text, kind, _JSON_OPTIONS | (options or {})))


def parse_payload(text: Column) -> Column:
    """The payload parsed against the 28-field schema plus a corrupt-record field."""
    struct = schema.reading_struct().add(T.StructField(CORRUPT_FIELD, T.StringType(), True))
    return parse_object(text, struct, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})


def _may_quote(text: Column, endings: tuple[str, ...]) -> Column:
    """Cheap substring test: could some field hold a quoted value with one of these endings?"""
    out = None
    for ending in endings:
        c = text.contains(ending)
        out = c if out is None else out | c
    return out


def quoted_special_fields(text: Column, parsed: Column) -> dict[str, Column]:
    """Per number field: true when its non-finite value was sent as a quoted string."""
    nan, infinity = _may_quote(text, _QUOTED_NAN_ENDINGS), _may_quote(text, _QUOTED_INFINITY_ENDINGS)
    out = {}
    for f in schema.NUMERIC_FIELDS:
        v = parsed.getField(f)
        maybe = (F.isnan(v) & nan) | ((F.abs(v) == F.lit(INF)) & infinity)
        out[f] = maybe & text.rlike(_key_then(f, '"'))
    return out


def decoded_fields(text: Column, parsed: Column,
                   quoted: dict[str, Column] | None = None) -> dict[str, Column]:
    """The 28 typed fields of a parsed payload, following the wire format's rules.

    Numbers keep NaN and Infinity when sent as bare tokens; a quoted value in a number
    field is null. Text fields take the string's text, and a bare ``NaN`` there is null.
    The update time stays text here; see :func:`parse_time`.
    """
    quoted = quoted or quoted_special_fields(text, parsed)
    out: dict[str, Column] = {}
    for f in schema.READING_FIELDS:
        v = parsed.getField(f)
        if f in schema.TEXT_FIELDS:
            bare = v.isin(*_BARE_TOKENS_AS_TEXT) & text.rlike(_key_then(f, r"[+-]?(NaN|Infinity)"))
            out[f] = F.when(bare | non_text_value(text, parsed, f), F.lit(None).cast("string")).otherwise(v)
        else:
            out[f] = F.when(quoted[f], F.lit(None).cast("double")).otherwise(v)
    return out


def non_text_value(text: Column, parsed: Column, field: str) -> Column:
    """True when a text field holds a boolean, object or array, which Spark renders as text."""
    v = parsed.getField(field)
    looks = v.isin("true", "false") | v.startswith("{") | v.startswith("[")
    return looks & text.rlike(_key_then(field, r"(true|false|\{|\[)"))


def quoted_special_number(text: Column, parsed: Column,
                          quoted: dict[str, Column] | None = None) -> Column:
    """True when some number field holds a quoted NaN or Infinity, which Spark would accept."""
    quoted = quoted or quoted_special_fields(text, parsed)
    out = None
    for f in schema.NUMERIC_FIELDS:
        c = F.coalesce(quoted[f], F.lit(False))
        out = c if out is None else out | c
    return out


def is_corrupt(text: Column, parsed: Column, quoted: dict[str, Column] | None = None) -> Column:
    """True unless the payload is exactly one JSON object whose fields have the right JSON types."""
    wrong_text = F.coalesce(non_text_value(text, parsed, schema.NAME), F.lit(False)) | F.coalesce(
        non_text_value(text, parsed, schema.TIME), F.lit(False))
    return (text.isNull() | (text == "") | parsed.isNull()
            | parsed.getField(CORRUPT_FIELD).isNotNull()
            | quoted_special_number(text, parsed, quoted) | wrong_text)


def encode_reading(fields: dict[str, Column]) -> Column:
    """One JSON object text with exactly the 28 field names as keys, nulls included."""
    return F.to_json(F.struct(*[fields[f].alias(f) for f in schema.READING_FIELDS]),
                     {"ignoreNullFields": "false"})
