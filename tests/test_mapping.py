"""Mapping documents: fences, unreadable bodies, shapes, metagraph identity and merges."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from graphloom.operators import metagraph as mg

# A small entities document made up for these tests.
ENT = {"entities": [{"entity": "Patient", "properties": [
    {"property": "Patient_ID", "is_key_property": True, "mapping_table": "visits", "mapping_column": "pid"},
    {"property": "Name", "is_key_property": False, "mapping_table": "visits", "mapping_column": "name"}]}]}


def _rel(name, src, dst, cond=None):
    return {"relationship": name, "source_entity": src, "target_entity": dst, "source_property": f"{src}_ID",
            "target_property": f"{dst}_ID", "source_mapping_table": "visits", "target_mapping_table": "visits",
            "source_mapping_column": "a", "target_mapping_column": "b", "joining_condition": cond}


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, domain string, kind string, version int, body string")


def test_reasons_for_unreadable_documents(spark):
    # Made up for the test: one good document, then fenced, null, truncated, mistyped and
    # incomplete copies of it, and an empty list.
    bad_type = json.loads(json.dumps(ENT))
    bad_type["entities"][0]["properties"][0]["mapping_column"] = 5
    missing = json.loads(json.dumps(ENT))
    del missing["entities"][0]["properties"][1]["mapping_table"]
    docs = _docs(spark, [
        (1, "h", "entities", 1, json.dumps(ENT)),
        (2, "h", "entities", 1, "```json\n" + json.dumps(ENT) + "\n```"),
        (3, "h", "entities", 1, None),
        (4, "h", "entities", 1, json.dumps(ENT)[:40]),
        (5, "h", "entities", 1, json.dumps(bad_type)),
        (6, "h", "entities", 1, json.dumps(missing)),
        (7, "h", "entities", 1, '{"entities": []}'),
        (8, "h", "relationships", 1, '{"relationships": []}'),
        (9, "h", "relationships", 1, '{"entities": []}'),
    ])
    got = {r["doc_id"]: r["reason"] for r in mg.unreadable_docs(docs).collect()}
    assert got == {3: "null_body", 4: "invalid_json", 5: "bad_shape", 6: "bad_shape", 9: "bad_shape"}
    flat = mg.flatten_entity_docs(docs)
    assert sorted({r["doc_id"] for r in flat.collect()}) == [1, 2]


def test_relationships_sharing_a_name_stay_apart(spark):
    body = json.dumps({"relationships": [_rel("In", "A", "B"), _rel("In", "C", "D")]})
    ents = spark.createDataFrame([("h", e) for e in "ABCD"], "domain string, entity string")
    rels = mg.flatten_relationship_docs(_docs(spark, [(1, "h", "relationships", 1, body)]))
    kept, left_out = mg.merge_relationships(rels, ents)
    t = mg.metagraph_tables(spark.createDataFrame([], "domain string, entity string, property string, "
                                                       "is_key boolean, source_table string, source_column string"),
                            kept)
    back = mg.relationship_config(t["RELATIONSHIP"], t["CONNECTS_FROM"], t["CONNECTS_TO"])
    assert sorted((r["source_entity"], r["target_entity"]) for r in back.collect()) == [("A", "B"), ("C", "D")]
    assert left_out.count() == 0


def test_unknown_entity_is_left_out(spark):
    body = json.dumps({"relationships": [_rel("Admitted_To", "A", "Bed")]})
    ents = spark.createDataFrame([("h", "A")], "domain string, entity string")
    kept, left_out = mg.merge_relationships(
        mg.flatten_relationship_docs(_docs(spark, [(1, "h", "relationships", 1, body)])), ents)
    assert kept.count() == 0 and left_out.count() == 1


def test_merge_is_additive_and_order_free(spark):
    v2 = json.loads(json.dumps(ENT))
    v2["entities"][0]["properties"][1]["mapping_column"] = "full_name"
    a = mg.flatten_entity_docs(_docs(spark, [(1, "h", "entities", 1, json.dumps(ENT))]))
    b = mg.flatten_entity_docs(_docs(spark, [(2, "h", "entities", 2, json.dumps(v2))]))
    ab = {tuple(r) for r in mg.merge_bindings(b, mg.merge_bindings(a)).collect()}
    ba = {tuple(r) for r in mg.merge_bindings(a, mg.merge_bindings(b)).collect()}
    again = {tuple(r) for r in mg.merge_bindings(a, mg.merge_bindings(a, mg.merge_bindings(b))).collect()}
    assert ab == ba == again and len(ab) == 3
    bad = mg.entity_config_violations(mg.merge_bindings(a, mg.merge_bindings(b)).drop("domain")).collect()
    assert [r["entity"] for r in bad] == ["Patient"]


def test_condition_normalisation(spark):
    df = spark.createDataFrame([("t1.a = t2.b",), ("t1.a==t2.b",), (" None ",), ("",)], "c string")
    from graphloom.functions.json_docs import normalized_condition
    got = [r[0] for r in df.select(normalized_condition(F.col("c"))).collect()]
    assert got == ["t1.a==t2.b", "t1.a==t2.b", None, None]
