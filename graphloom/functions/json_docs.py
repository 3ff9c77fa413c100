"""Reading mapping documents: JSON bodies that describe entities and relationships.

A discovery step (a person or a model) returns documents shaped as::

    {"entities": [{"entity", "properties": [{"property", "is_key_property",
                                             "mapping_table", "mapping_column"}]}]}
    {"relationships": [{"relationship", "source_entity", "source_property",
                        "source_mapping_table", "source_mapping_column",
                        "target_entity", "target_property", "target_mapping_table",
                        "target_mapping_column", "joining_condition"}]}

Everything here is a column expression, so documents are parsed on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTITY_PROPERTY_FIELDS = ("property", "is_key_property", "mapping_table", "mapping_column")
RELATIONSHIP_FIELDS = (
    "relationship", "source_entity", "source_property", "source_mapping_table",
    "source_mapping_column", "target_entity", "target_property", "target_mapping_table",
    "target_mapping_column",
)

ENTITY_DOC_SCHEMA = (
    "struct<entities: array<struct<entity: string, properties: array<struct<"
    "property: string, is_key_property: boolean, mapping_table: string, mapping_column: string>>>>>"
)
RELATIONSHIP_DOC_SCHEMA = (
    "struct<relationships: array<struct<relationship: string, source_entity: string, "
    "source_property: string, source_mapping_table: string, source_mapping_column: string, "
    "target_entity: string, target_property: string, target_mapping_table: string, "
    "target_mapping_column: string, joining_condition: string>>>"
)

# Fields whose JSON type is checked (every other type is a shape error).
_ENTITY_TYPES = {"entity": "STRING", "property": "STRING", "is_key_property": "BOOLEAN",
                 "mapping_table": "STRING", "mapping_column": "STRING"}
_RELATIONSHIP_TYPES = {f: "STRING" for f in RELATIONSHIP_FIELDS} | {"joining_condition": "(?:STRING|VOID)"}


# What separates the comparisons of one joining condition.
_AND = r"(?i)\s+and\s+|\s*&&\s*"


def strip_fence(body: Column) -> Column:
    """Remove a surrounding markdown code fence (```` ``` ```` or ```` ```json ````)."""
    fenced = r"(?s)^\s*```[A-Za-z0-9_-]*\s*\n?(.*?)\n?\s*```\s*$"
    return F.when(body.rlike(fenced), F.regexp_extract(body, fenced, 1)).otherwise(body)


def _types_ok(schema_text: Column, types: dict[str, str]) -> Column:
    ok = F.lit(True)
    for field, typ in types.items():
        ok = ok & ~schema_text.rlike(rf"(^|[<, ]){field}: (?!{typ}\b)")
    return ok


def entity_doc_status(body: Column) -> tuple[Column, Column]:
    """(parsed struct, reason) for an entities body; reason is null when readable."""
    text = strip_fence(body)
    parsed = F.from_json(text, ENTITY_DOC_SCHEMA)
    variant = F.try_parse_json(text)
    fields_ok = F.forall(
        parsed["entities"],
        lambda e: e["entity"].isNotNull() & e["properties"].isNotNull() & F.forall(
            e["properties"], lambda p: p["property"].isNotNull() & p["is_key_property"].isNotNull()
            & p["mapping_table"].isNotNull() & p["mapping_column"].isNotNull()),
    )
    shape_ok = (parsed["entities"].isNotNull() & fields_ok
                & _types_ok(F.schema_of_variant(variant), _ENTITY_TYPES))
    reason = (F.when(body.isNull(), F.lit("null_body"))
              .when(variant.isNull(), F.lit("invalid_json"))
              .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("bad_shape")))
    return parsed, reason


def relationship_doc_status(body: Column) -> tuple[Column, Column]:
    """(parsed struct, reason) for a relationships body; reason is null when readable."""
    text = strip_fence(body)
    parsed = F.from_json(text, RELATIONSHIP_DOC_SCHEMA)
    variant = F.try_parse_json(text)
    fields_ok = F.forall(
        parsed["relationships"],
        lambda r: _all_not_null(r, RELATIONSHIP_FIELDS),
    ) & F.forall(F.from_json(F.get_json_object(text, "$.relationships"), "array<map<string,string>>"),
                 lambda r: F.map_contains_key(r, "joining_condition"))
    shape_ok = (parsed["relationships"].isNotNull() & fields_ok
                & _types_ok(F.schema_of_variant(variant), _RELATIONSHIP_TYPES))
    reason = (F.when(body.isNull(), F.lit("null_body"))
              .when(variant.isNull(), F.lit("invalid_json"))
              .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("bad_shape")))
    return parsed, reason


def _all_not_null(s: Column, fields) -> Column:
    out = F.lit(True)
    for f in fields:
        out = out & s[f].isNotNull()
    return out


def no_join(cond: Column) -> Column:
    """True when a joining condition means "no join": null, empty, blank or ``None``."""
    return cond.isNull() | (F.trim(cond) == "") | (F.trim(cond) == "None")


def normalized_condition(cond: Column) -> Column:
    """Condition text with spaces removed and a single ``=`` written as ``==``; null for no join."""
    squeezed = F.regexp_replace(F.regexp_replace(cond, _AND, "&&"), r"\s+", "")
    return F.when(no_join(cond), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(squeezed, r"(?<![=!<>])=(?!=)", "=="))


def join_keys(cond: Column, source_table: Column) -> Column:
    """Parse ``a.x == b.y`` (or ``=``) into ``array<struct<source_column, target_column>>``.

    Several comparisons, joined by ``and`` or ``&&``, give one element each.  The side
    that names ``source_table`` gives the source column; the other side gives the target
    column.  No join gives an empty array.
    """
    return F.when(no_join(cond), F.array().cast(
        "array<struct<source_column:string,target_column:string>>")).otherwise(
        F.transform(F.split(F.trim(cond), _AND), lambda part: _join_key(part, source_table)))


def _join_key(comparison: Column, source_table: Column) -> Column:
    parts = F.split(F.trim(comparison), r"\s*==?\s*", 2)
    left, right = F.trim(parts.getItem(0)), F.trim(parts.getItem(1))
    side = r"^(.*)\.([^.]*)$"
    lt, lc = F.regexp_extract(left, side, 1), F.regexp_extract(left, side, 2)
    rt, rc = F.regexp_extract(right, side, 1), F.regexp_extract(right, side, 2)
    left_is_source = (lt == source_table) | (rt != source_table)
    return F.struct(
        F.when(left_is_source, lc).otherwise(rc).alias("source_column"),
        F.when(left_is_source, rc).otherwise(lc).alias("target_column"),
    )
