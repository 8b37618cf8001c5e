"""A relational database as a source or as a second warehouse, over JDBC.

Reads run a query on the database with ``spark.read.jdbc`` (optionally split
into ranges of a numeric column, so tasks read in parallel).  A period
publish stages the new rows first, then deletes the period in the target
table and appends the staged rows in one JDBC write; the delete runs on the
Spark driver through the JDBC driver named in ``properties``.  The database
and its driver jar are supplied by the deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int = 0, upper: int = 0, parts: int = 1) -> DataFrame:
    """Rows of ``query`` on the database at ``url``; times come back without zone."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query).option("preferTimestampNTZ", True)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower).option(
            "upperBound", upper
        ).option("numPartitions", parts)
    return reader.load()


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statement: str) -> int:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        count = stmt.executeUpdate(statement)
        conn.commit()
        return int(count)
    finally:
        conn.close()


def publish_period(
    spark: SparkSession, rows: DataFrame, url: str, table: str, properties: dict[str, str],
    year: int, month: int | None, staging: str, batch_size: int = 10_000,
) -> int:
    """Replace one year or month of ``table`` in the database with ``rows``.

    ``rows`` are written to ``staging`` (a new Parquet folder) first, so the
    delete happens only once the new rows are complete; then the period is
    deleted and the staged rows are appended.  Returns the rows deleted.
    """
    rows.write.mode("errorifexists").parquet(staging)
    ready = spark.read.parquet(staging)
    where = f"EXTRACT(YEAR FROM date) = {int(year)}"
    if month is not None:
        where += f" AND EXTRACT(MONTH FROM date) = {int(month)}"
    deleted = _execute(spark, url, properties, f"DELETE FROM {table} WHERE {where}")
    writer = ready.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.mode("append").save()
    return deleted
