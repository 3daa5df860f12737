"""Sink schema documents: parse, check and apply them.

A document is JSON of the form ``{"fields": [{"name", "type", "mode"}, ...]}``
using the types STRING, INTEGER and DATETIME and the modes NULLABLE and
REQUIRED (names matched ignoring case; a missing mode means NULLABLE).
Documents are parsed in Spark with a declared schema, so the same rules
check one document given as a job parameter and a whole table of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.datetimes import parse_load_text
from ..schemas import SCHEMA_DOCUMENT, SINK_DOCUMENT_TYPES

# Type names a document may use, and the Spark type each loads as.
DOCUMENT_TYPES = {"STRING": T.StringType(), "INTEGER": T.LongType(), "DATETIME": T.TimestampNTZType()}
# Modes a document may use.
DOCUMENT_MODES = ("NULLABLE", "REQUIRED")


class SchemaDocumentError(ValueError):
    """A schema document that cannot type the sink rows."""


@dataclass(frozen=True)
class DocumentField:
    name: str
    type: str
    mode: str


# Spark's JSON reader also takes single quotes and NaN unless told otherwise.
JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


END = "end of the value"


def strict_json(text: Column, schema: T.DataType) -> Column:
    """Parse text holding exactly one JSON value of ``schema``; null otherwise.

    ``from_json`` stops after the first value and ignores what follows. So the
    text becomes a field of an object with another field after it, which is
    only found if the text is one whole value.
    """
    whole = T.StructType([T.StructField("value", schema), T.StructField(END, T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(f',"{END}":1}}')), whole, JSON_ONLY)
    # Passed on through an array, so that the text is parsed once.
    return F.get(F.filter(F.array(parsed), lambda p: p[END] == 1), F.lit(0))["value"]


def _is_json_string(element: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.variant_get(element, path, "variant")) == "STRING", F.lit(False))


def document_checks(documents: DataFrame, column: str = "document") -> DataFrame:
    """Add ``reason`` (first failed check, or null) and ``fields`` to each document row.

    Checks in order: 'bad_json' (not a JSON object with a ``fields`` array of
    objects that all have a name and a type), 'duplicate_field' (two names
    equal ignoring case), 'unknown_type', 'unknown_mode'.
    """
    doc = strict_json(F.col(column), SCHEMA_DOCUMENT)
    fields = doc.getField("fields")
    # from_json turns a JSON number into text; the JSON types of each name and
    # type are checked on the document parsed as a VARIANT instead.
    raw_fields = F.try_variant_get(F.try_parse_json(F.col(column)), "$.fields", "array<variant>")
    texts = F.forall(raw_fields, lambda x: _is_json_string(x, "$.name") & _is_json_string(x, "$.type"))
    well_formed = (
        doc.isNotNull()
        & fields.isNotNull()
        & F.forall(fields, lambda f: f.isNotNull() & f["name"].isNotNull() & f["type"].isNotNull())
        & F.coalesce(texts, F.lit(False))
    )
    names = F.transform(fields, lambda f: F.lower(f["name"]))
    duplicate = F.size(F.array_distinct(names)) < F.size(names)
    unknown_type = F.exists(fields, lambda f: ~F.upper(f["type"]).isin(*DOCUMENT_TYPES))
    unknown_mode = F.exists(
        fields, lambda f: f["mode"].isNotNull() & ~F.upper(f["mode"]).isin(*DOCUMENT_MODES)
    )
    reason = (
        F.when(~well_formed, "bad_json")
        .when(duplicate, "duplicate_field")
        .when(unknown_type, "unknown_type")
        .when(unknown_mode, "unknown_mode")
    )
    return documents.withColumn("fields", F.when(well_formed, fields)).withColumn("reason", reason)


def _named(name: str, type_: str):
    return lambda f: (F.lower(f["name"]) == name) & (F.upper(f["type"]) == type_)


def _sink_fit(fields: Column, exact: bool) -> Column:
    """Every sink column appears with its type; other fields only if allowed."""
    has_all = F.lit(True)
    for name, type_ in SINK_DOCUMENT_TYPES.items():
        has_all = has_all & F.exists(fields, _named(name, type_))
    sink_names = list(SINK_DOCUMENT_TYPES)
    if exact:
        others_ok = F.forall(fields, lambda f: F.lower(f["name"]).isin(*sink_names))
    else:
        others_ok = F.forall(
            fields,
            lambda f: F.lower(f["name"]).isin(*sink_names)
            | (F.coalesce(F.upper(f["mode"]), F.lit("NULLABLE")) == "NULLABLE"),
        )
    return has_all & others_ok


def validate_documents(schemas: DataFrame) -> DataFrame:
    """One row per document: ``schema_id``, ``reason`` and whether it ``fits`` the sink.

    A document fits when it passes every check, names each sink column with
    its sink type, and any other field is NULLABLE (its column then loads as
    null).
    """
    checked = document_checks(schemas)
    fits = F.col("reason").isNull() & _sink_fit(F.col("fields"), exact=False)
    return checked.select("schema_id", "reason", F.coalesce(fits, F.lit(False)).alias("fits"))


def run_document_failure(fields: Column, reason: Column) -> Column:
    """Why a run cannot load with a document: a check's reason or 'schema_mismatch'.

    A run's document must name exactly the nine sink columns with their sink
    types; modes NULLABLE or REQUIRED.
    """
    return F.when(reason.isNotNull(), reason).when(
        ~F.coalesce(_sink_fit(fields, exact=True), F.lit(False)), "schema_mismatch"
    )


def parse_document(spark: SparkSession, document: str) -> list[DocumentField]:
    """Check one document and return its fields, raising SchemaDocumentError if invalid."""
    if document is None:
        raise SchemaDocumentError("missing schema document")
    one = spark.createDataFrame([(document,)], "document string")
    row = document_checks(one).select("reason", "fields").first()
    if row.reason is not None:
        raise SchemaDocumentError(f"schema document rejected: {row.reason}")
    return [
        DocumentField(f.name, f.type.upper(), (f.mode or "NULLABLE").upper()) for f in row.fields
    ]


def document_struct(fields: list[DocumentField]) -> T.StructType:
    """The Spark schema a list of document fields loads as (all columns nullable)."""
    return T.StructType([T.StructField(f.name, DOCUMENT_TYPES[f.type], True) for f in fields])


def _typed(c: Column, f: DocumentField) -> Column:
    if f.type == "STRING":
        out = c.cast("string")
    elif f.type == "INTEGER":
        parsed = c.try_cast("bigint")
        lossy = parsed.cast("double") != c.try_cast("double")
        out = F.when(
            c.isNotNull() & (parsed.isNull() | lossy),
            F.raise_error(F.concat(F.lit(f"value does not fit INTEGER in {f.name}: "), c.cast("string"))),
        ).otherwise(parsed)
    else:
        out = parse_load_text(c.cast("string"), f"DATETIME in {f.name}")
    if f.mode == "REQUIRED":
        out = F.when(out.isNull(), F.raise_error(F.lit(f"null in REQUIRED column {f.name}"))).otherwise(out)
    return out


def apply_schema(df: DataFrame, fields: list[DocumentField]) -> DataFrame:
    """Type rows by document fields, matching columns by name (ignoring case).

    Output columns follow the document order. A document field missing from
    the input becomes null; an input column the document lacks raises, as
    does any value that does not parse as its type (the query fails when the
    rows are computed, before anything is written from them).
    """
    by_lower = {c.lower(): c for c in df.columns}
    known = {f.name.lower() for f in fields}
    extra = [c for c in df.columns if c.lower() not in known]
    if extra:
        raise SchemaDocumentError(f"input columns missing from the document: {extra}")
    cols = []
    for f in fields:
        src = by_lower.get(f.name.lower())
        c = F.col(src) if src is not None else F.lit(None).cast("string")
        cols.append(_typed(c, f).cast(DOCUMENT_TYPES[f.type]).alias(f.name))
    return df.select(*cols)
