"""Jobs over text records: people as headerless CSV lines and persons as
nested JSON documents, plus a declared table with a computed column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.sources.files import typed_csv
from tideway.sources.messages import is_json_object, json_map, json_number, json_text, with_parsed_json
from tideway.sources.tables import declare_table, describe_columns, read_table

PEOPLE_CSV_FIELDS = [("id", "bigint"), ("name", "string"), ("age", "int"), ("gender", "string")]


def people_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed people rows and the quarantined malformed lines (with line_no)."""
    return typed_csv(lines, "line", ["line_no"], PEOPLE_CSV_FIELDS, required=["id"])


def read_people_csv(spark: SparkSession, root: str) -> DataFrame:
    """People from headerless CSV lines; malformed lines go to a quarantine
    table below the shared folder."""
    from tideway.sinks import run_folder, write_keyed_table

    rows, quarantine = people_csv(read_table(spark, root, "people_lines"))
    write_keyed_table(quarantine, run_folder(spark, "read_people_csv/quarantine"))
    return rows


PEOPLE_COMPUTED = {"age_exp": "CAST(age + 10 AS INT)"}


def people_table(lines: DataFrame, view: str | None = None) -> DataFrame:
    """The declared people table over CSV lines: physical columns id, name,
    age, gender and the computed column age_exp = age + 10."""
    rows, _ = people_csv(lines)
    physical = rows.select(*[name for name, _ in PEOPLE_CSV_FIELDS])
    return declare_table(physical, computed=PEOPLE_COMPUTED, view=view)


def people_table_schema(spark: SparkSession, root: str) -> DataFrame:
    """The declared people table's columns in order, with their types and
    whether each is computed."""
    table = people_table(read_table(spark, root, "people_lines"), view="people_declared")
    return spark.createDataFrame(describe_columns(table, set(PEOPLE_COMPUTED)),
                                 "pos int, col_name string, data_type string, computed boolean")


def _parsed_docs(spark: SparkSession, root: str, fields_ddl: str) -> DataFrame:
    """Person documents that parse as one JSON object, parsed into ``_doc``."""
    docs = with_parsed_json(read_table(spark, root, "person_docs"), "doc", fields_ddl, "_doc")
    return docs.where(is_json_object(F.col("_doc")))


def read_person_docs_map(spark: SparkSession, root: str) -> DataFrame:
    """Person documents with the name object read as a string map: nick,
    height (as text) and the number of keys."""
    docs = _parsed_docs(spark, root, "id VARIANT, name VARIANT")
    parsed = F.col("_doc")
    name = json_map(parsed.getField("name"))
    return docs.select(
        "line_no", json_number(parsed.getField("id"), "bigint", quoted=False).alias("id"),
        F.try_element_at(name, F.lit("nick")).alias("nick"),
        F.try_element_at(name, F.lit("height")).alias("height"),
        F.size(name).cast("int").alias("n_keys")).withColumn(
        "n_keys", F.when(F.col("n_keys") >= 0, F.col("n_keys")))


def read_person_docs_struct(spark: SparkSession, root: str) -> DataFrame:
    """Person documents with the name object as a typed record; height is an
    integer given as a JSON number or a quoted string of digits."""
    docs = _parsed_docs(spark, root, "id VARIANT, name VARIANT")
    parsed = F.col("_doc")
    field = lambda key: F.try_variant_get(parsed.getField("name"), f"$.{key}", "variant")
    return docs.select(
        "line_no", json_number(parsed.getField("id"), "bigint", quoted=False).alias("id"),
        json_text(field("nick")).alias("nick"), json_text(field("formal")).alias("formal"),
        json_number(field("height"), "int").alias("height"))


def read_person_docs_friends(spark: SparkSession, root: str) -> DataFrame:
    """Person documents' friends array: its length and the first friend's name
    and address (array positions count from one)."""
    docs = _parsed_docs(spark, root, "id VARIANT, friends VARIANT")
    parsed = F.col("_doc")
    friends = F.try_variant_get(parsed.getField("friends"), "$", "array<variant>")
    first = F.try_element_at(friends, F.lit(1))
    return docs.select(
        "line_no", json_number(parsed.getField("id"), "bigint", quoted=False).alias("id"),
        F.when(friends.isNotNull(), F.size(friends)).cast("int").alias("n_friends"),
        json_text(F.try_variant_get(first, "$.name", "variant")).alias("first_name"),
        F.try_element_at(json_map(F.try_variant_get(first, "$.info", "variant")), F.lit("addr")).alias("first_addr"))
