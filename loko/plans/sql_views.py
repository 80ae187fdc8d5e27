"""Read-only SQL over the sensor table, and titled views for dashboards.

A user's text is accepted only if Spark's parser takes it as a single query, so
statements (DROP, INSERT, SET, several statements) fail before anything runs. This guards against mistakes, not against a
determined user: functions such as ``reflect`` still run inside a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT_VIEW = "current_view"


class QueryRejected(ValueError):
    """The text is not a single read-only query."""


def _strip(sql: str) -> str:
    text = sql.strip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def run_query(spark: SparkSession, sql: str) -> DataFrame:
    """Parse and analyse ``sql`` as one query; return its (lazy) result."""
    text = _strip(sql)
    if not text:
        raise QueryRejected("empty query")
    try:
        # The text must be one query by itself, not only inside the brackets.
        spark._jsparkSession.sessionState().sqlParser().parseQuery(text)
        return spark.sql(f"SELECT * FROM (\n{text}\n) AS q")
    except Exception as err:  # parse and analysis errors of any kind
        raise QueryRejected(f"query rejected: {err}") from err


def define_titled_view(spark: SparkSession, sql: str, title: str) -> DataFrame:
    """Check ``sql``, then make it ``current_view`` with its title on every row.

    A query that fails the check raises and leaves the current view as it was.
    """
    checked = run_query(spark, sql)
    view = checked.select(F.lit(title).alias("title"), "*")
    view.createOrReplaceTempView(CURRENT_VIEW)
    return spark.table(CURRENT_VIEW)
