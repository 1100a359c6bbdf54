"""Loading the marketplace export from delimited files into catalog tables,
publishing the marts as views, and quarantining malformed review records.

The file paths, database name and table locations are arguments; tables are
external Parquet tables under a caller-chosen root, so repeated loads append
and a second declaration changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.functions.dates import timestamp_ntz
from martlens.operators.checks import row_counts
from martlens.plans import marts
from martlens.plans.commerce import preview_values
from martlens.plans.mart_views import MART_VIEWS
from martlens.schemas import MARKETPLACE, ORDER_REVIEWS, PERSONS
from martlens.session import shared_root
from martlens.sources import catalog, delimited
from martlens.sources.tables import read_tables

PREVIEW_ROWS = 10
# Malformed review records, kept whole as their raw text.
QUARANTINE = T.StructType([T.StructField("record", T.StringType())])


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def register_tables(spark: SparkSession, database: str, root: str) -> DataFrame:
    """Declare, if missing, the marketplace database and its nine typed tables
    (locations under ``root``); list every declared column with its 1-based
    position and Spark SQL type."""
    catalog.ensure_database(spark, database, root)
    for name, schema in MARKETPLACE.items():
        catalog.declare_table(spark, database, name, schema, f"{root}/{name}")
    declared = {t.name for t in spark.catalog.listTables(database)}
    missing = set(MARKETPLACE) - declared
    if missing or database not in {d.name for d in spark.catalog.listDatabases()}:
        raise RuntimeError(f"tables not declared in {database}: {sorted(missing)}")
    return catalog.declared_columns(spark, database, list(MARKETPLACE))


def load_csv_tables(spark: SparkSession, files: dict[str, str], database: str, root: str
                    ) -> DataFrame:
    """Read each table's CSV file against its declared schema (header skipped,
    columns by position, unparsable fields null) and append the rows to the
    table of that name.  Input files stay in place.  Returns the rows now in
    each loaded table."""
    register_tables(spark, database, root)
    for name, path in files.items():
        parsed = delimited.read_csv(spark, path, MARKETPLACE[name])
        catalog.append_by_position(parsed, qualified(database, name))
    return row_counts({name: spark.table(qualified(database, name)) for name in files})


def catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {name: spark.table(qualified(database, name)) for name in MARKETPLACE}


def publish_marts(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Publish the five marts, with default thresholds, as permanent views of the database;
    each view is recomputed from its tables on every read, in any session."""
    for name, sql in MART_VIEWS.items():
        catalog.create_view(spark, database, name, sql)
    return {name: spark.table(qualified(database, name)) for name in MART_VIEWS}


def build_marts(spark: SparkSession, files: dict[str, str], database: str, root: str
                ) -> DataFrame:
    """The whole reporting job: load the CSV files, publish the five mart views, show the
    first ten rows of each, and report each view's row count (0 for a mart with no kept
    group)."""
    load_csv_tables(spark, files, database, root)
    views = publish_marts(spark, database)
    for view in views.values():
        view.show(PREVIEW_ROWS)
    return reduce(DataFrame.unionByName, [
        view.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("view_name"), "row_count") for name, view in views.items()])


def view_totals(spark: SparkSession, database: str) -> DataFrame:
    """Per mart view, as this session finds the tables now: ``row_count``, and ``counted``, the sum
    of the orders (or item rows) that its rows stand for."""
    totals = []
    for name in MART_VIEWS:
        view = catalog.fresh_table(spark, qualified(database, name))
        orders = "orders_handled" if "orders_handled" in view.columns else "total_orders"
        totals.append(view.agg(F.count("*").alias("row_count"), F.coalesce(F.sum(orders), F.lit(0)).alias("counted"))
                      .select(F.lit(name).alias("view_name"), "row_count", "counted"))
    return reduce(DataFrame.unionByName, totals)


def read_reviews_raw(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The review file read as raw delimited text, one row per record."""
    return delimited.read_raw(spark, path, ORDER_REVIEWS)


def load_reviews_with_quarantine(spark: SparkSession, path: str | list[str], database: str,
                                 root: str) -> DataFrame:
    """Load well-formed raw review records as typed rows into the review table
    and set malformed ones aside, whole and as raw text, in a quarantine
    table.  Returns how many records went each way (two rows always)."""
    register_tables(spark, database, root)
    catalog.declare_table(spark, database, "order_reviews_quarantine", QUARANTINE,
                          f"{root}/order_reviews_quarantine")
    lines = delimited.raw_lines(spark, path).withColumn(
        "_ok", delimited.well_formed(ORDER_REVIEWS))
    shared_root(spark)
    lines = lines.checkpoint()
    good = delimited.parse_raw(lines.where("_ok"), ORDER_REVIEWS)
    catalog.append_by_position(good, qualified(database, "order_reviews"))
    catalog.append_by_position(lines.where(~F.col("_ok")).select(F.col("value").alias("record")),
                               qualified(database, "order_reviews_quarantine"))
    return lines.groupBy(F.when(F.col("_ok"), "loaded").otherwise("quarantined").alias("status")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("records")) \
        .unionByName(spark.createDataFrame([("loaded", 0), ("quarantined", 0)],
                                           "status string, records bigint")) \
        .groupBy("status").agg(F.sum("records").cast("bigint").alias("records"))


def insert_persons_with_defaults(spark: SparkSession, rows: DataFrame, database: str, root: str,
                                 as_of) -> DataFrame:
    """Append person rows that lack ``dt_create`` to a (new or existing)
    person table, by column name, filling the creation time with ``as_of``;
    returns the table after the append."""
    catalog.ensure_database(spark, database, root)
    catalog.declare_table(spark, database, "persons", PERSONS, f"{root}/persons")
    catalog.append_with_defaults(rows, qualified(database, "persons"),
                                 {"dt_create": timestamp_ntz(as_of)})
    return spark.table(qualified(database, "persons"))


def marketplace_previews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of every marketplace table and the first ten of every mart."""
    tables = {name: (df, 5) for name, df in read_tables(spark, data_dir, *MARKETPLACE).items()}
    jobs = dict(zip(MART_VIEWS, (marts.monthly_sales_job, marts.state_ranking_job, marts.seller_performance_job,
                                 marts.delivery_performance_job, marts.category_analysis_job)))
    return preview_values(tables | {name: (job(spark, data_dir), PREVIEW_ROWS) for name, job in jobs.items()})


def register_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the marketplace tables (if missing) and list their columns;
    the stored tables must have exactly the declared schemas."""
    for name, schema in MARKETPLACE.items():
        stored = [(f.name, f.dataType.simpleString())
                  for f in spark.read.parquet(f"{data_dir}/{name}.parquet").schema.fields]
        declared = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        if stored != declared:
            raise ValueError(f"{name}: stored columns {stored} differ from {declared}")
    return register_tables(spark, "marketplace", f"{shared_root(spark)}/marketplace")
