"""Uploaded JSON documents: parsing, typed records and record checks.

Bodies are parsed with Spark's own JSON parser, inside tasks, one document per
row, so nothing passes through the driver and the work spreads over the
documents. Each record becomes a VARIANT of its own: only a single record, not
a body, has to fit into one. Two details of the parser decide the design:

* it ignores content after the first value, so "exactly one JSON value" is
  tested by putting the body inside brackets and inside braces, each time with
  a mark behind it. A body that closes the one itself does not parse inside the
  other;
* it casts between types on extraction ("7" reads as 7), so every field is
  typed by its variant schema first: a value of the wrong JSON type is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
DRIVER_FIELDS = [
    ("driver_id", "bigint"),
    ("name", "string"),
    ("location", "point"),
    ("vehicle_type", "string"),
    ("rating", "double"),
    ("status", "string"),
    ("traffic_zone", "string"),
]
RIDER_FIELDS = [("rider_id", "bigint"), ("location", "point"), ("preferred_vehicle", "string"), ("urgency", "string")]
# Largest value that a VARIANT holds.
MAX_RECORD_BYTES = 128 * 1024 * 1024
BOM = "\ufeff"
BUNDLE_ARRAYS = "struct<drivers: array<variant>, riders: array<variant>>"


def parsed_body(body: Column, kind: str) -> Column:
    """A struct of value, the body read as a Spark type (NULL if it is something else), and one: is it one JSON value?"""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    braced = F.from_json(F.concat(F.lit('{"value":'), body, F.lit(',"end":0}')), f"value {kind}, end int", strict)
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", strict)
    whole = F.get(listed, F.lit(1)).isNotNull() & ~body.startswith(BOM)

    def judged(parts: Column) -> Column:
        one = F.coalesce(parts["whole"] & (parts["braced"]["end"] == 0), F.lit(False))
        return F.struct(F.when(one, parts["braced"]["value"]).alias("value"), one.alias("one"))

    # As the element of an array, the body is parsed once; as a mere column, once for each use.
    return F.get(F.transform(F.array(F.struct(whole.alias("whole"), braced.alias("braced"))), judged), F.lit(0))


def single_value(text: Column) -> Column:
    """The one JSON value of a line as VARIANT; NULL when it is not exactly one value (or has a BOM).

    A VARIANT cannot hold a value of MAX_RECORD_BYTES or more. Such a line raises an error, since it may be valid.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    one = (
        F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & F.coalesce(F.try_variant_get(wrapped, "$[1]", "int") == F.lit(0), F.lit(False))
        & ~text.startswith(BOM)
        & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    )
    too_long = F.octet_length(text) >= F.lit(MAX_RECORD_BYTES)
    error = F.raise_error(F.lit(f"a record of {MAX_RECORD_BYTES} bytes or more cannot be parsed"))
    return F.when(too_long, error.cast("variant")).when(one, F.try_variant_get(wrapped, "$[0]", "variant"))


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.isin(*INT_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The raw VARIANT of a top-level field; SQL NULL when the key is absent or v is no object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_long(x: Column) -> Column:
    return F.when(vtype(x).isin(*INT_TYPES), F.try_variant_get(x, "$", "bigint"))


def as_double(x: Column) -> Column:
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def as_string(x: Column) -> Column:
    return F.when(vtype(x) == F.lit("STRING"), F.try_variant_get(x, "$", "string"))


def as_point(x: Column) -> Column:
    elems = F.try_variant_get(x, "$", "array<variant>")
    return F.when(is_array(x), F.transform(elems, as_double))


def typed(v: Column, name: str, kind: str) -> Column:
    x = field(v, name)
    if kind == "bigint":
        return as_long(x)
    if kind == "double":
        return as_double(x)
    if kind == "string":
        return as_string(x)
    if kind == "point":
        return as_point(x)
    raise ValueError(kind)


def elements(v: Column, path: str = "$") -> Column:
    """The VARIANT elements of an array at ``path``; NULL when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def is_jsonl(file_name: Column) -> Column:
    return F.coalesce(file_name.endswith(".jsonl"), F.lit(False))


def nonblank_lines(body: Column) -> Column:
    """Non-blank lines of a JSON Lines body, without their line breaks."""
    lines = F.transform(F.split(body, "\n"), lambda s: F.regexp_replace(s, "\r$", ""))
    return F.filter(lines, lambda s: s.rlike(r"\S"))


def line_value(line: Column) -> Column:
    return single_value(line)


# -- record extraction ------------------------------------------------------------------------


def array_records(docs: DataFrame) -> DataFrame:
    """(doc_id, position, rec) for each element of documents whose body is one JSON array."""
    records = parsed_body(F.col("body"), "array<variant>")["value"]
    return docs.select("doc_id", F.posexplode(records).alias("position", "rec"))


def line_records(docs: DataFrame) -> DataFrame:
    """(doc_id, position, line, rec) per non-blank line; rec is NULL when the line is not one JSON value."""
    return (
        docs.select("doc_id", F.posexplode(nonblank_lines(F.col("body"))).alias("position", "line"))
        .withColumn("rec", line_value(F.col("line")))
    )


def bundle_records(docs: DataFrame, role: str) -> DataFrame:
    """(doc_id, position, rec) per element of a bundle's ``role`` array; absent or non-array gives none."""
    records = parsed_body(F.col("body"), f"struct<{role}: array<variant>>")["value"][role]
    return docs.select("doc_id", F.posexplode(records).alias("position", "rec"))


def typed_columns(rec: Column, fields: list[tuple[str, str]]) -> list[Column]:
    return [typed(rec, name, kind).alias(name) for name, kind in fields]


def scan_driver_arrays(docs: DataFrame) -> DataFrame:
    """Driver files holding one JSON array, read into typed driver rows."""
    sel = docs.where((F.col("kind") == "drivers") & ~is_jsonl(F.col("file_name")))
    recs = array_records(sel)
    return recs.select("doc_id", F.col("position").cast("int"), *typed_columns(F.col("rec"), DRIVER_FIELDS))


def scan_rider_lines(docs: DataFrame) -> DataFrame:
    """Rider files in JSON Lines layout; a line that is not one JSON object is kept as a corrupt record."""
    sel = docs.where((F.col("kind") == "riders") & is_jsonl(F.col("file_name")))
    recs = line_records(sel)
    ok = is_object(F.col("rec"))
    cols = [F.when(ok, c).alias(name) for c, (name, _) in zip(typed_columns(F.col("rec"), RIDER_FIELDS), RIDER_FIELDS)]
    return recs.select(
        "doc_id",
        F.col("position").cast("int"),
        *cols,
        F.when(~ok, F.col("line")).alias("corrupt_record"),
    )


BUNDLE_COLUMNS = [
    ("name", "string"),
    ("location", "point"),
    ("vehicle_type", "string"),
    ("rating", "double"),
    ("status", "string"),
    ("traffic_zone", "string"),
    ("preferred_vehicle", "string"),
    ("urgency", "string"),
]
DRIVER_ONLY = {"name", "vehicle_type", "rating", "status", "traffic_zone"}
RIDER_ONLY = {"preferred_vehicle", "urgency"}


def scan_bundles(docs: DataFrame) -> DataFrame:
    """Bundles split into driver and rider records, one row per array element."""
    sel = docs.where(F.col("kind") == "bundle")
    parts = []
    for role, id_field, skip in (("drivers", "driver_id", RIDER_ONLY), ("riders", "rider_id", DRIVER_ONLY)):
        recs = bundle_records(sel, role)
        rec = F.col("rec")
        cols = [
            (F.lit(None).cast("array<double>" if kind == "point" else kind) if name in skip else typed(rec, name, kind)).alias(name)
            for name, kind in BUNDLE_COLUMNS
        ]
        parts.append(
            recs.select(
                "doc_id",
                F.lit(role).alias("role"),
                F.col("position").cast("int"),
                typed(rec, id_field, "bigint").alias("entity_id"),
                *cols,
            )
        )
    return parts[0].unionByName(parts[1])


# -- checks -----------------------------------------------------------------------------------


def _falsy(x: Column) -> Column:
    """Absent, null, false, 0 or '' (JavaScript falsiness of a JSON value)."""
    t = vtype(x)
    zero = is_number(x) & (F.try_variant_get(x, "$", "double") == F.lit(0.0))
    empty = (t == F.lit("STRING")) & (F.try_variant_get(x, "$", "string") == F.lit(""))
    false = (t == F.lit("BOOLEAN")) & ~F.try_variant_get(x, "$", "boolean")
    return x.isNull() | F.coalesce((t == F.lit("VOID")) | zero | empty | false, F.lit(False))


def _empty_or_null(x: Column) -> Column:
    t = vtype(x)
    empty = (t == F.lit("STRING")) & (F.try_variant_get(x, "$", "string") == F.lit(""))
    return x.isNull() | F.coalesce((t == F.lit("VOID")) | empty, F.lit(False))


def _two_elements(loc: Column) -> Column:
    return is_array(loc) & F.coalesce(F.size(elements(loc)) == F.lit(2), F.lit(False))


def _numeric_pair(loc: Column) -> Column:
    return is_number(F.try_variant_get(loc, "$[0]", "variant")) & is_number(F.try_variant_get(loc, "$[1]", "variant"))


def record_reasons(rec: Column, id_field: str, check_vehicle: bool) -> tuple[Column, Column]:
    """(strict_reason, presence_reason): the first failed check of a record, NULL when it passes."""
    obj = is_object(rec)
    ident, loc, veh = field(rec, id_field), field(rec, "location"), field(rec, "vehicle_type")
    strict = (
        F.when(~obj | _falsy(ident), F.lit("missing_id"))
        .when(~_two_elements(loc), F.lit("bad_location"))
        .when(~_numeric_pair(loc), F.lit("bad_coordinates"))
    )
    presence = F.when(~obj | ident.isNull(), F.lit("missing_id")).when(~_two_elements(loc), F.lit("bad_location"))
    if check_vehicle:
        strict = strict.when(_empty_or_null(veh), F.lit("missing_vehicle_type"))
        presence = presence.when(veh.isNull(), F.lit("missing_vehicle_type"))
    return strict, presence


def uploaded_records(docs: DataFrame, role: str) -> DataFrame:
    """Every uploaded record of one role: JSON Lines files, array files and bundle arrays.

    Columns: doc_id, role ('drivers'/'riders' for files, 'bundle' for bundles), position, rec.
    """
    files = docs.where(F.col("kind") == role)
    lines = line_records(files.where(is_jsonl(F.col("file_name")))).select("doc_id", "position", "rec")
    arrays = array_records(files.where(~is_jsonl(F.col("file_name"))))
    bundles = bundle_records(docs.where(F.col("kind") == "bundle"), role)
    return (
        lines.unionByName(arrays)
        .withColumn("role", F.lit(role))
        .unionByName(bundles.withColumn("role", F.lit("bundle")))
        .select("doc_id", "role", F.col("position").cast("int"), "rec")
    )


def validate_records(docs: DataFrame, role: str) -> DataFrame:
    """Each uploaded record of ``role`` labelled with its first failed check under both rule sets."""
    id_field = "driver_id" if role == "drivers" else "rider_id"
    recs = uploaded_records(docs, role)
    strict, presence = record_reasons(F.col("rec"), id_field, role == "drivers")
    return recs.select("doc_id", "role", "position", strict.alias("strict_reason"), presence.alias("presence_reason"))


def split_valid(checked: DataFrame, reason: str = "strict_reason") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) records under one rule set; rejected keep their reason."""
    return checked.where(F.col(reason).isNull()), checked.where(F.col(reason).isNotNull())


def first_failure(checked: DataFrame, reason: str = "strict_reason") -> DataFrame | None:
    """Fail-fast mode: the first rejected record in (doc_id, role, position) order, or None.

    Only the one offending row is brought back to the driver.
    """
    bad = checked.where(F.col(reason).isNotNull()).orderBy("doc_id", "role", "position").limit(1).collect()
    return bad[0] if bad else None


def document_verdicts(docs: DataFrame) -> DataFrame:
    """One verdict per document: ok, malformed, not_array, not_object or empty."""
    body, files = F.col("body"), F.col("kind").isin("drivers", "riders")
    of_file, of_bundle = parsed_body(body, "array<variant>"), parsed_body(body, BUNDLE_ARRAYS)

    def state(records: Column) -> Column:
        return F.when(records.isNull(), F.lit("not_array")).when(F.size(records) == 0, F.lit("empty"))

    def file_verdict(p: Column) -> Column:
        return F.when(~p["one"], F.lit("malformed")).otherwise(state(p["value"]))

    def bundle_verdict(p: Column) -> Column:
        arrays = F.coalesce(state(p["value"]["drivers"]), state(p["value"]["riders"]))
        return F.when(~p["one"], F.lit("malformed")).when(p["value"].isNull(), F.lit("not_object")).otherwise(arrays)

    judge = lambda parsed, verdict: F.get(F.transform(F.array(parsed), verdict), F.lit(0))
    verdict = F.when(files, judge(of_file, file_verdict)).otherwise(judge(of_bundle, bundle_verdict))
    return docs.select("doc_id", "kind", F.coalesce(verdict, F.lit("ok")).alias("verdict"))
