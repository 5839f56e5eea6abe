"""Run ad hoc SQL against a DataFrame."""

import threading

from pyspark.sql import DataFrame, SparkSession

_temp_view_lock = threading.Lock()


def run_sql(df: DataFrame, statement: str, view_name: str = "stage") -> DataFrame:
    """Run a query with ``df`` registered as the temp view ``view_name``; other views stay visible.

    The view is registered only while Spark resolves the statement. Later calls cannot change the
    result, and any existing view with the same name is restored afterwards.
    """
    spark = df.sparkSession
    with _temp_view_lock:
        previous_view = (
            spark.table(view_name) if _is_temporary_view(spark, view_name) else None
        )
        # Dropping a view uncaches its plan; the no-op filter changes the plan so df stays cached.
        df.filter("true").createOrReplaceTempView(view_name)
        try:
            return spark.sql(statement)
        finally:
            if previous_view is None:
                spark.catalog.dropTempView(view_name)
            else:
                previous_view.createOrReplaceTempView(view_name)


def _is_temporary_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
