"""Decoding and quarantine of product-view records.

Each payload is parsed once with ``from_json`` against a declared schema, so
nothing is inferred from the data and no field can make a record unreadable.
Both documented forms of
``store_id`` (number or quoted number), ``time_stamp`` (number or string of
digits) and the e-mail field (``email_address`` or ``email``) are accepted.

A record is rejected with reason ``bad_json`` when its payload is NULL or not
one JSON object, and ``bad_local_time`` when ``local_time`` is missing or not
an exact ``yyyy-MM-dd HH:mm:ss`` with a real date and hour 0-23.  Every other
record is accepted and counts as one view; a wrongly typed field, such as a number in a
text field, just becomes NULL.  Parsing happens before records are de-duplicated by (partition,
offset), so the de-duplicating shuffle moves the narrow decoded columns and
never the raw payload (unless a caller asks for it, as the rejects table does).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.functions.agents import browser_family, os_family
from viewstar.functions.local_time import local_date, local_hour
from viewstar.functions.timeutil import utc_date
from viewstar.functions.urls import normalize_host, url_host, url_tld

OPTION_TYPE = T.ArrayType(T.StructType([
    T.StructField("option_label", T.StringType()),
    T.StructField("option_id", T.StringType()),
    T.StructField("value_label", T.StringType()),
    T.StructField("value_id", T.StringType()),
]))

# The sixteen event fields and their decoded types, in payload order.
EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("time_stamp", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("api_version", T.StringType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("local_time", T.StringType()),
    T.StructField("show_recommendation", T.StringType()),
    T.StructField("current_url", T.StringType()),
    T.StructField("referrer_url", T.StringType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("option", OPTION_TYPE),
])

EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]
STRING_FIELDS = [f.name for f in EVENT_SCHEMA.fields if isinstance(f.dataType, T.StringType)
                 and f.name != "email_address"]
# Top-level payload fields whose arrival form is audited: the sixteen plus
# the older clients' 'email'.
PAYLOAD_FIELDS = EVENT_FIELDS + ["email"]

REASON_BAD_JSON = "bad_json"
REASON_BAD_LOCAL_TIME = "bad_local_time"

_JSON_SPACE = " \t\r\n"
_J = "_json"

# Text fields are read as text, whatever JSON type they hold; options by their declared
# shape; the time stamp with its JSON type, as only a string may not be signed.
_TEXT_FIELDS = STRING_FIELDS + ["email_address", "email"]
PAYLOAD_SCHEMA = T.StructType([
    T.StructField(n, T.VariantType() if n == "time_stamp" else OPTION_TYPE if n == "option" else T.StringType())
    for n in PAYLOAD_FIELDS])


# Every field with its JSON type, for the audit of forms.
FORM_SCHEMA = T.StructType([T.StructField(n, T.VariantType()) for n in PAYLOAD_FIELDS])


def _with_object(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the payload read by ``schema`` (NULL unless it is one JSON object) and ``is_object``.

    The payload is parsed as the only element of an array, so text after the object is
    an error.
    """
    value = F.col("value")
    trimmed = F.trim(value, F.lit(_JSON_SPACE))
    braced = trimmed.startswith("{") & trimmed.endswith("}")
    return (records
            .withColumn("_elements", F.when(braced, F.from_json(
                F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema),
                {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})))
            .withColumn("is_object", F.coalesce(F.size("_elements") == 1, F.lit(False)))
            .withColumn(_J, F.when(F.col("is_object"), F.get("_elements", F.lit(0))))
            .drop("_elements"))


def json_form(field: str) -> Column:
    """How a top-level field arrived: absent, null, string, number, boolean,
    array or object, read from the first character of its JSON text."""
    first = F.substring(F.to_json(f"{_J}.{field}"), 1, 1)
    return (F.when(first.isNull(), F.lit("absent"))
            .when(first == "n", F.lit("null"))
            .when(first == '"', F.lit("string"))
            .when(first.isin("t", "f"), F.lit("boolean"))
            .when(first == "[", F.lit("array"))
            .when(first == "{", F.lit("object"))
            .otherwise(F.lit("number")))


def _integer_text(text: Column, type_name: str, pattern: str) -> Column:
    """``text`` as an integer when it matches ``pattern`` and fits, else NULL."""
    return F.when(text.rlike(pattern),
                  F.trim(text, F.lit(" \t\r\n\f\u000b\"")).try_cast(type_name))


def _looks_nested(text: Column) -> Column:
    return text.startswith("{") | text.startswith("[")


#: The quote that ends the name of a text field, or a name written with escapes (six
#: characters a letter at most), where a number or a boolean follows.  What follows is looked
#: at first, as few names have such a value.
_UNQUOTED = r'"(?=\s*+:\s*+[-0-9tf])(?:(?<="(?:%s)")|(?<=\\[^"]{0,%d}"))' % (
    "|".join(_TEXT_FIELDS), 6 * max(map(len, _TEXT_FIELDS)))


def parse_payloads(records: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Add the decoded event fields, ``is_object``, ``view_date``,
    ``view_hour`` and ``reason`` (NULL for accepted records) to records.

    Record columns other than ``value`` pass through unchanged.
    """
    parsed = _with_object(records, PAYLOAD_SCHEMA)
    # Text fields that hold or look like something else are rare; only then is the payload
    # read again to see which of them are strings.
    nested = F.exists(F.array_compact(F.array(*[F.col(f"{_J}.{n}") for n in _TEXT_FIELDS])), _looks_nested)
    doubtful = F.col("is_object") & (nested | F.col("value").rlike(_UNQUOTED))
    parsed = parsed.withColumn("_typed", F.when(doubtful, F.try_parse_json("value")))
    passthrough = [c for c in records.columns if c != "value"]
    # The one-row generator over the parsed struct is a barrier: filters on
    # decoded fields stay above it, so the payload is parsed once per record
    # (a projection would let the optimizer inline the parse into every
    # pushed-down predicate).
    fields = parsed.select(*passthrough, *(["value"] if keep_payload else []), "is_object", "_typed",
                           F.inline(F.array(F.col(_J))))
    texts = {n: F.when(F.col("_typed").isNull() & ~_looks_nested(F.col(n))
                       | F.to_json(F.variant_get("_typed", f"$.{n}", "variant")).startswith('"'), F.col(n))
             for n in _TEXT_FIELDS}
    typed = fields.withColumns(texts | {
        # store_id: a JSON integer, or a string holding one once surrounding
        # white space is removed (both arrive as the same text).
        "store_id": _integer_text(F.col("store_id"), "int", r"^\s*[+-]?[0-9]+\s*\z"),
        # time_stamp: an integer or a string of digits.
        "time_stamp": _integer_text(F.to_json("time_stamp"), "bigint", r'^(-?[0-9]+|"[0-9]+")\z'),
        "email_address": F.coalesce(texts["email_address"], texts["email"]),
    }).drop("email", "_typed")
    day = local_date("local_time")
    return (typed
            .withColumn("view_date", day)
            .withColumn("view_hour", local_hour("local_time"))
            .withColumn("reason",
                        F.when(~F.col("is_object"), F.lit(REASON_BAD_JSON))
                        .when(F.col("view_date").isNull(), F.lit(REASON_BAD_LOCAL_TIME))))


RECORD_KEY = ["kafka_partition", "kafka_offset"]


def with_derived(parsed: DataFrame, normalize_hosts: bool = False) -> DataFrame:
    """Add hosts, domain, agent families, date parts and arrival date.

    These are plain projections: a query that does not select one never
    evaluates it (the optimizer prunes unused expressions).  With
    ``normalize_hosts`` the page host is normalised (case, port, query,
    trailing dots) before its domain is taken, so ``SHOP.DE:8443`` finds the
    same country as ``shop.de``; by default hosts stay as cut from the URL,
    which is what the stored dimensions hold.
    """
    page_host = url_host("current_url")
    if normalize_hosts:
        page_host = normalize_host(page_host)
    return parsed.withColumns({
        "year": F.year("view_date"),
        "month": F.month("view_date"),
        "day": F.dayofmonth("view_date"),
        "current_host": page_host,
        "domain": url_tld(page_host),
        "referrer_host": url_host("referrer_url"),
        "browser": browser_family("user_agent"),
        "os": os_family("user_agent"),
        "arrival_date": utc_date("kafka_ts"),
    })


def events(records: DataFrame, keep_payload: bool = False,
           normalize_hosts: bool = False) -> DataFrame:
    """Every record decoded and enriched, with its ``reason``; not yet
    de-duplicated (see :func:`accepted`)."""
    return with_derived(parse_payloads(records, keep_payload=keep_payload), normalize_hosts)


def _select_distinct(df: DataFrame, columns, distinct: bool) -> DataFrame:
    cols = list(RECORD_KEY) + [c for c in columns if c not in RECORD_KEY]
    if not distinct:
        return df.select(*cols)
    # Records without a key (lines of a text file) are never copies of each other.
    keyless = F.when(F.col("kafka_offset").isNull(), F.monotonically_increasing_id())
    # Copies of a record are whole-row equal, so they decode to equal rows:
    # a distinct over the record key and the selected columns keeps one row
    # per record with a hash aggregation (partial on the map side) that only
    # moves the narrow selection.
    return df.select(*cols, keyless.alias("_keyless")).distinct().drop("_keyless")


def accepted(records: DataFrame, columns=(), distinct: bool = True,
             normalize_hosts: bool = False) -> DataFrame:
    """Accepted records, one row per (partition, offset), with the record key
    and the requested decoded or derived ``columns``."""
    ev = events(records, normalize_hosts=normalize_hosts)
    return _select_distinct(ev.where(F.col("reason").isNull()), columns, distinct)


def classify(records: DataFrame, columns=(), distinct: bool = True) -> DataFrame:
    """Every distinct record with ``reason`` (NULL when accepted) and the
    requested columns."""
    return _select_distinct(events(records), ["reason", *columns], distinct)


def classify_with_rejects(records: DataFrame, columns=(), distinct: bool = True) -> DataFrame:
    """Every distinct record with ``reason``, the requested columns and
    ``rejected_value`` -- the payload as given, kept only for rejected records
    so accepted rows stay narrow.  One decode serves both outputs of a load."""
    ev = events(records, keep_payload=True).withColumn(
        "rejected_value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return _select_distinct(ev, ["reason", "rejected_value", *columns], distinct)


def rejected_records(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Records that cannot load, with their reason and the payload as given."""
    bad = events(records, keep_payload=True).where(F.col("reason").isNotNull())
    return _select_distinct(bad, ["reason", "value"], distinct)


def decode_events(records: DataFrame, distinct: bool = True) -> DataFrame:
    """The sixteen decoded fields of every record whose payload is one JSON
    object, whatever its local time."""
    objects = events(records).where(F.col("is_object"))
    return _select_distinct(objects, EVENT_FIELDS, distinct)


def project_event_fields(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Accepted events flattened to the fields the warehouse uses."""
    return accepted(records, ["product_id", "store_id", "user_agent", "view_date",
                              "view_hour", "current_host", "domain", "referrer_host"],
                    distinct)


def payload_forms(records: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per (record, field) with the field's arrival form, over
    distinct records whose payload is one JSON object."""
    parsed = _with_object(records, FORM_SCHEMA).where("is_object")
    forms = parsed.select(*RECORD_KEY,
                          F.array(*[json_form(name) for name in PAYLOAD_FIELDS]).alias("forms"))
    if distinct:
        forms = forms.distinct()
    fields = F.array(*[F.lit(name) for name in PAYLOAD_FIELDS])
    # posexplode_outer: the array is never empty, and the outer form infers
    # no extra filter that would be pushed below (and re-parse) the payload.
    exploded = forms.select(*RECORD_KEY, F.posexplode_outer("forms").alias("pos", "form"))
    return exploded.select(*RECORD_KEY, F.element_at(fields, F.col("pos") + 1).alias("field"),
                           "form")
