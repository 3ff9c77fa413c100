"""The university graph: professors, courses, and the key-only Department and Semester
entities that exist only as columns of the staff and course extracts.

Member_Of links a professor to a department within staff rows, Lectures a
professor to a course and Runs_In a course to a semester within course rows,
and Hosted_By reaches a course's department through the teaching professor, a
cross-table join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.mapping import Entity, Mapping, Relationship, TableBinding
from graphloom.operators.nodes import node_keys
from graphloom.plans.build import build_graph
from graphloom.plans.graph import GraphPlan
from graphloom.plans.mapping_jobs import validated_mapping
from graphloom.session import new_run_dir
from graphloom.sources.extracts import UNIVERSITY_TABLES, read_tables

PROFESSOR = Entity("Professor", "Professor_ID", (TableBinding(
    "professor_records", "professor_id", (("Professor_Name", "professor_name"), ("Designation", "designation"),
                                          ("Years_of_Experience", "years_of_experience"))),))
DEPARTMENT = Entity("Department", "Department_ID", (TableBinding("professor_records", "department_id", ()),))
COURSE = Entity("Course", "Course_ID", (TableBinding(
    "course_records", "course_id", (("Course_Name", "course_name"), ("Credit", "credit"))),))
SEMESTER = Entity("Semester", "Semester", (TableBinding("course_records", "semester", ()),))

MEMBER_OF = Relationship("Member_Of", "Professor", "Professor_ID", "professor_records", "professor_id",
                         "Department", "Department_ID", "professor_records", "department_id")
LECTURES = Relationship("Lectures", "Professor", "Professor_ID", "course_records", "professor_id",
                        "Course", "Course_ID", "course_records", "course_id")
RUNS_IN = Relationship("Runs_In", "Course", "Course_ID", "course_records", "course_id",
                       "Semester", "Semester", "course_records", "semester")
HOSTED_BY = Relationship("Hosted_By", "Course", "Course_ID", "course_records", "course_id",
                         "Department", "Department_ID", "professor_records", "department_id",
                         (("professor_id", "professor_id"),))

UNIVERSITY_GRAPH = Mapping((PROFESSOR, DEPARTMENT, COURSE, SEMESTER), (MEMBER_OF, LECTURES, RUNS_IN, HOSTED_BY))


def _plan(spark: SparkSession, data_dir: str) -> GraphPlan:
    return GraphPlan(read_tables(spark, data_dir, UNIVERSITY_TABLES), UNIVERSITY_GRAPH)


def department_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-only Department nodes: distinct non-null raw department values of staff rows."""
    return _plan(spark, data_dir).nodes("Department")


DEPARTMENT_NODES_SQL = "SELECT DISTINCT department_id AS Department_ID FROM professor_records WHERE department_id IS NOT NULL"


def semester_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-only Semester nodes with the number of courses running in each (Runs_In edges)."""
    plan = _plan(spark, data_dir)
    runs_in = plan.edges("Runs_In")
    counts = runs_in.groupBy(F.col("dst").alias("Semester")).agg(F.count(F.lit(1)).alias("n_courses"))
    return (plan.nodes("Semester").join(counts, "Semester", "left")
            .select("Semester", F.coalesce("n_courses", F.lit(0)).cast("bigint").alias("n_courses")))


SEMESTER_NODES_SQL = """
SELECT semester AS Semester, count(DISTINCT course_id) AS n_courses
FROM course_records WHERE semester IS NOT NULL GROUP BY semester
"""


def member_of_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professor -Member_Of-> Department within staff rows; resends keep every edge."""
    return _plan(spark, data_dir).edges("Member_Of")


MEMBER_OF_EDGES_SQL = """
SELECT DISTINCT professor_id AS src, department_id AS dst FROM professor_records
WHERE professor_id IS NOT NULL AND department_id IS NOT NULL
"""


def hosted_by_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course -Hosted_By-> Department through the teaching professor (course rows joined to staff rows)."""
    return _plan(spark, data_dir).edges("Hosted_By")


HOSTED_BY_EDGES_SQL = """
SELECT DISTINCT c.course_id AS src, p.department_id AS dst
FROM course_records c JOIN professor_records p ON c.professor_id = p.professor_id
WHERE c.course_id IS NOT NULL AND p.department_id IS NOT NULL
"""


def department_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department <-Member_Of- Professor -Lectures-> Course: professors and courses per department."""
    plan = _plan(spark, data_dir)
    profs = node_keys(plan.tables["professor_records"], "professor_id").withColumnRenamed("key", "src")
    member = plan.edges("Member_Of").select(F.col("dst").alias("department_key"), F.col("src").alias("p"))
    lectures = (plan.candidates("Lectures").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                .join(profs, "src", "left_semi").select(F.col("src").alias("p"), F.col("dst").alias("course")))
    paths = member.join(lectures, "p")
    return paths.groupBy("department_key").agg(F.count_distinct("p").alias("n_professors"),
                                                F.count_distinct("course").alias("n_courses"))


DEPARTMENT_COURSES_SQL = """
WITH m AS (SELECT DISTINCT professor_id AS p, department_id AS d FROM professor_records
           WHERE professor_id IS NOT NULL AND department_id IS NOT NULL),
l AS (SELECT DISTINCT professor_id AS p, course_id AS c FROM course_records
      WHERE course_id IS NOT NULL AND professor_id IN (SELECT professor_id FROM professor_records
                                                       WHERE professor_id IS NOT NULL))
SELECT d AS department_key, count(DISTINCT p) AS n_professors, count(DISTINCT c) AS n_courses
FROM m JOIN l USING (p) GROUP BY d
"""


def build_university_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the university graph from its version-1 mapping documents; counts per label and relationship."""
    tables = read_tables(spark, data_dir, UNIVERSITY_TABLES)
    mapping = validated_mapping(spark, data_dir, "university", 1, tables)
    return build_graph(spark, tables, mapping, new_run_dir(spark, "graph"))


def _uni_nodes(label: str, key: str, table: str) -> str:
    return (f"SELECT 'node' AS element, '{label}' AS name, count(DISTINCT {key}) AS n_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT extract_file, line_no FROM {table} WHERE {key} IS NULL)) "
            f"AS n_dropped FROM {table}")


def _uni_edges(rel: str, cand: str, src: str, dst: str) -> str:
    return (f"SELECT 'edge', '{rel}', count(*) FILTER (WHERE src IN ({src}) AND dst IN ({dst})), "
            f"count(*) FILTER (WHERE src IS NULL OR dst IS NULL OR src NOT IN ({src}) OR dst NOT IN ({dst})) "
            f"FROM ({cand})")


_PROF = "SELECT professor_id FROM professor_records WHERE professor_id IS NOT NULL"
_DEPT = "SELECT department_id FROM professor_records WHERE department_id IS NOT NULL"
_COURSE = "SELECT course_id FROM course_records WHERE course_id IS NOT NULL"
_SEM = "SELECT semester FROM course_records WHERE semester IS NOT NULL"
BUILD_UNIVERSITY_GRAPH_SQL = "\nUNION ALL\n".join([
    _uni_nodes("Professor", "professor_id", "professor_records"),
    _uni_nodes("Department", "department_id", "professor_records"),
    _uni_nodes("Course", "course_id", "course_records"),
    _uni_nodes("Semester", "semester", "course_records"),
    _uni_edges("Member_Of", "SELECT DISTINCT professor_id AS src, department_id AS dst FROM professor_records",
               _PROF, _DEPT),
    _uni_edges("Lectures", "SELECT DISTINCT professor_id AS src, course_id AS dst FROM course_records", _PROF, _COURSE),
    _uni_edges("Runs_In", "SELECT DISTINCT course_id AS src, semester AS dst FROM course_records", _COURSE, _SEM),
    _uni_edges("Hosted_By", "SELECT DISTINCT c.course_id AS src, p.department_id AS dst FROM course_records c "
               "JOIN professor_records p ON c.professor_id = p.professor_id", _COURSE, _DEPT),
])
