"""A graph over an order star schema, built by the same mapping-driven operators.

Customers and parts are nodes keyed by integers; ``Bought`` links a customer to
every part on the lines of the customer's orders, a relationship that exists
only through the join of orders to line items.  Following it backwards answers
"which customers bought each part".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.mapping import Entity, Mapping, Relationship, TableBinding
from graphloom.plans.graph import GraphPlan
from graphloom.sources.extracts import read_tables

CUSTOMER = Entity("Customer", "Customer_Key", (TableBinding("customer", "c_custkey", (("Name", "c_name"),)),))
PART = Entity("Part", "Part_Key", (TableBinding("part", "p_partkey", (("Name", "p_name"),)),))
BOUGHT = Relationship("Bought", "Customer", "Customer_Key", "orders", "o_custkey",
                      "Part", "Part_Key", "lineitem", "l_partkey", (("o_orderkey", "l_orderkey"),))
ORDER_GRAPH = Mapping((CUSTOMER, PART), (BOUGHT,))


def customer_part_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (part, customer) pair where the customer has an order with a line for the part, with names.

    Only the join columns and the two endpoint columns of orders and line items
    are read; each side is reduced to distinct (order, end) pairs before the join.
    """
    tables = read_tables(spark, data_dir, ("customer", "part", "orders", "lineitem"))
    plan = GraphPlan(tables, ORDER_GRAPH)
    bought = plan.edges("Bought")
    customers = plan.nodes("Customer").select(F.col("Customer_Key").alias("src"), F.col("Name").alias("customer_name"))
    parts = plan.nodes("Part").select(F.col("Part_Key").alias("dst"), F.col("Name").alias("part_name"))
    return (bought.join(parts, "dst").join(customers, "src")
            .select(F.col("dst").alias("part_key"), "part_name", F.col("src").alias("customer_key"),
                    "customer_name"))


CUSTOMER_PART_PURCHASES_SQL = """
SELECT DISTINCT l.l_partkey AS part_key, p.p_name AS part_name, o.o_custkey AS customer_key, c.c_name AS customer_name
FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey
JOIN part p ON p.p_partkey = l.l_partkey JOIN customer c ON c.c_custkey = o.o_custkey
"""
