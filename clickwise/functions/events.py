"""Column expressions for event payloads, event times, weights and type counts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run the same way in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwise import settings

# Fields of a decoded event, in output order, with the Spark type each is
# decoded to.  The time is kept as text here and parsed separately.
EVENT_FIELDS = (
    ("event_id", "string"),
    ("user_id", "int"),
    ("item_id", "int"),
    ("event_type", "string"),
    ("event_time", "string"),
    ("device", "string"),
    ("country", "string"),
    ("session_id", "string"),
)

# ISO-8601 instant with a mandatory offset: date, 'T', time, an optional
# fraction of up to six digits, then 'Z' or +HH:MM / -HH:MM.  \z anchors at the
# very end, so a trailing newline does not match.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def payload_variant(value: Column) -> Column:
    """Parse message bytes as JSON into a VARIANT.

    Null when the bytes are null, empty, not valid UTF-8 (a plain cast would
    silently keep the bad bytes) or not one JSON value.  Single quotes, cut-off text
    and text after the value are not JSON.  An object that names a key twice is
    null too, as it doesn't say which value holds.
    """
    # The parser stops after the first value.  The payload is therefore parsed as
    # the first of two elements, the second being its checksum: if that is not the
    # next and last one, the text is more than one value.
    text = value.cast("string")
    checksum = F.crc32(value)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")))
    return F.when(F.is_valid_utf8(text), F.get(F.transform(
        F.array(whole),
        lambda v: F.when(
            (F.try_variant_get(v, "$[1]", "bigint") == checksum) & F.try_variant_get(v, "$[2]", "variant").isNull(),
            F.try_variant_get(v, "$[0]", "variant"),
        ),
    ), F.lit(0)))


def variant_kind(v: Column, path: str | None = None) -> Column:
    """The JSON kind of a variant or of one of its fields: OBJECT..., STRING,
    BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, ARRAY..., VOID for JSON null, or
    null when the field is missing."""
    node = v if path is None else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(node)


def is_json_object(v: Column) -> Column:
    """True when the payload parsed to a JSON object."""
    return F.coalesce(variant_kind(v).startswith("OBJECT"), F.lit(False))


def json_string_field(v: Column, name: str) -> Column:
    """A JSON string field kept exactly; null when missing or not a string."""
    path = f"$.{name}"
    return F.when(variant_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_int_field(v: Column, name: str) -> Column:
    """A JSON integer field within the signed 32-bit range; null otherwise
    (missing, null, text such as "123", fractions, or too large)."""
    path = f"$.{name}"
    return F.when(variant_kind(v, path) == "BIGINT", F.try_variant_get(v, path, "int"))


def json_text_field(v: Column, name: str) -> Column:
    """The text of a field whatever its JSON kind; null when missing or null."""
    return F.try_variant_get(v, f"$.{name}", "string")


def event_time_text(v: Column) -> Column:
    """Time text from field event_time, or from the older field timestamp when
    event_time is missing or null."""
    return F.coalesce(json_text_field(v, "event_time"), json_text_field(v, "timestamp"))


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text with an offset to a UTC instant, to the microsecond.

    Anything not of the exact form (see ISO_INSTANT_PATTERN) or naming an
    impossible date or time gives null; nothing raises.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def event_weight(event_type: Column, weights: dict[str, float] | None = None) -> Column:
    """Weight of an event type; exact match, anything else (null too) is 0.0."""
    weights = settings.EVENT_WEIGHTS if weights is None else weights
    expr = None
    for name, weight in weights.items():
        cond = event_type == F.lit(name)
        expr = F.when(cond, F.lit(float(weight))) if expr is None else expr.when(cond, F.lit(float(weight)))
    if expr is None:
        return F.lit(0.0)
    return expr.otherwise(F.lit(0.0))


def positive_flag(event_type: Column, positive_types=None) -> Column:
    """1 when the type is exactly one of the positive types, else 0 (null too)."""
    positive_types = settings.POSITIVE_TYPES if positive_types is None else positive_types
    return F.when(event_type.isin(*positive_types), F.lit(1)).otherwise(F.lit(0))


def type_count_aggregates(event_type: Column, count_columns: dict[str, str] | None = None) -> list[Column]:
    """One bigint count aggregate per counted event type, exact match."""
    count_columns = settings.COUNT_COLUMNS if count_columns is None else count_columns
    return [F.count_if(event_type == F.lit(name)).alias(out) for name, out in count_columns.items()]
