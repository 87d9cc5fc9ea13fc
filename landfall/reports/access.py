"""Ad hoc lake access for analysts: SQL views and single-country partition reads."""

import re
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from landfall.model.arrivals import count_arrivals
from landfall.model.calendar import REPORT_YEAR
from landfall.model.codes import build_port_dimension
from landfall.model.lake import Lake
from landfall.model.star import Star
from landfall.model.tables import ARRIVALS, TABLES
from landfall.plans.build import ensure_lake_with_table
from landfall.reports.cities import city_dimension
from landfall.storage import files

ARRIVALS_BY_STATE_AND_MONTH = """
WITH states AS (
    SELECT state_code, min(state_name) AS state_name FROM region GROUP BY state_code
), months AS (
    SELECT
        arrival_state AS state_code, year(arrival_date) AS year, month(arrival_date) AS month,
        count(*) AS n_arrivals, count(DISTINCT residency) AS n_countries
    FROM arrivals
    WHERE arrival_date BETWEEN :from_date AND :to_date
    GROUP BY ALL
)
SELECT state_code, year, month, state_name, n_arrivals, n_countries
FROM months JOIN states USING (state_code)
"""

GATEWAYS_BY_COUNTRY = """
WITH routes AS (
    SELECT residency, entry_port, count(*) AS n_arrivals
    FROM arrivals
    WHERE residency IS NOT NULL AND entry_port IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY residency ORDER BY n_arrivals DESC, entry_port) AS rank,
        n_arrivals / sum(n_arrivals) OVER (PARTITION BY residency) AS share
    FROM routes
)
SELECT
    residency, l.label AS residence_name, rank, entry_port, p.label AS port_name,
    lower(c.city_name) AS city, c.state_code, c.total_population, r.n_arrivals, share
FROM ranked r
LEFT JOIN labels l ON l.domain = 'country' AND l.code = string(residency)
LEFT JOIN port p ON p.port_code = entry_port
LEFT JOIN city c ON lower(c.city_name) = lower(p.city) AND c.state_code = p.state_code
WHERE rank <= :top_n
"""

# These views need the code dictionary, which a lake may lack and raw input requires parsing.
DICTIONARY_VIEWS = {
    "labels": lambda star: star.labels,
    "port": lambda star: build_port_dimension(star.labels),
    "city": city_dimension,
}


def run_query(star: Star, question: str, **parameters: Any) -> DataFrame:
    """Run SQL against temp views of the six tables plus ``labels``, ``port`` and ``city``.

    Parameters are bound to ``:name`` markers, never interpolated into the query.
    """
    for table in TABLES:
        star.rows(table).createOrReplaceTempView(table.name)
    for name in DICTIONARY_VIEWS.keys() & re.findall(r"[\w:]+", question.lower()):
        if star.has_labels():
            DICTIONARY_VIEWS[name](star).createOrReplaceTempView(name)
    return star.spark.sql(question, args=parameters)


def sql_over_lake(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(REPORT_YEAR, 1, 1),
    to_date: date = date(REPORT_YEAR, 12, 31),
) -> DataFrame:
    """Count arrivals and distinct countries per state and month in a date range, using SQL."""
    star = Star(spark, data_dir)
    return run_query(
        star, ARRIVALS_BY_STATE_AND_MONTH, from_date=from_date, to_date=to_date
    )


def sql_gateways_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Report the top entry ports and their cities for each country of residence, using SQL."""
    return run_query(Star(spark, data_dir), GATEWAYS_BY_COUNTRY, top_n=top_n)


def read_arrivals_for_residency(lake: Lake, residency: int | None) -> DataFrame:
    """Read one ``residency`` partition of the arrivals table without listing the others."""
    table = lake.complete_table(ARRIVALS)
    partition_dir = f"residency={residency}"
    if residency is None or not files.exists(
        lake.spark, files.join(table.path, partition_dir)
    ):
        return table.empty()
    return table.read(partition_dir).filter(col("residency") == residency)


def get_top_residency(arrivals: DataFrame) -> int | None:
    """Return the residency code with the most arrivals, breaking ties by lowest code."""
    counts = count_arrivals(arrivals.dropna(subset="residency"), "residency")
    top_row = counts.orderBy(desc("n_arrivals"), "residency").first()
    return top_row.residency if top_row else None


def read_lake_partition(
    spark: SparkSession, data_dir: str, residency: int | None = None
) -> DataFrame:
    """Read one country's arrivals partition, defaulting to the country with the most arrivals.

    If ``data_dir`` is a raw data directory, its arrivals are loaded into a lake first.
    """
    lake = Lake(spark, data_dir)
    if not lake.exists():
        lake = ensure_lake_with_table(spark, data_dir, ARRIVALS)
    if residency is None:
        residency = get_top_residency(lake.read(ARRIVALS))
    return read_arrivals_for_residency(lake, residency)
