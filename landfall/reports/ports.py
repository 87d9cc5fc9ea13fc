"""Entry port reports: cities, airports, flights, successor ports and onward travel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    least,
    regexp_extract,
    when,
)

from landfall.functions.numbers import null_to_zero
from landfall.functions.text import MISSING_PLACEHOLDER, normalize_place_name
from landfall.model.arrivals import count_arrivals
from landfall.model.codes import AIR, entries, build_port_dimension, with_pooled_state
from landfall.model.demographics import arrivals_per_1000
from landfall.model.places import HUB_TYPE, to_region_code
from landfall.model.star import Star
from landfall.operators.graph import resolve_pointer_chains
from landfall.operators.groups import share_of_group_total, top_n_per_group


def count_by_port(arrivals: DataFrame, *group_columns: str) -> DataFrame:
    """Count arrivals by ``port_code`` and ``group_columns``."""
    return count_arrivals(
        arrivals, col("entry_port").alias("port_code"), *group_columns
    )


def split_port_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the port dimension, with each label split into city and state."""
    return build_port_dimension(Star(spark, data_dir).labels)


def get_domestic_ports(labels: DataFrame) -> DataFrame:
    """Return ports whose label contains both a city and a state."""
    return (
        build_port_dimension(labels).select("port_code", "city", "state_code").dropna()
    )


def origins_by_port_city(
    arrivals: DataFrame, labels: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Count arrivals per port city and country of residence, and join the city's population."""
    populations = demographics.groupBy(
        normalize_place_name("city_name").alias("city"), "state_code"
    ).agg(
        F.max("total_population").alias("total_population"),
        F.max("foreign_born").alias("foreign_born"),
    )
    return (
        count_by_port(arrivals, "residency")
        .join(get_domestic_ports(labels), "port_code")
        .groupBy(normalize_place_name("city").alias("city"), "state_code", "residency")
        .agg(
            F.sum("n_arrivals").alias("n_arrivals"),
            count("*").cast("int").alias("n_ports"),
        )
        .join(populations, ["city", "state_code"], "left")
        .select("*", arrivals_per_1000())
    )


def port_city_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals by port city and country of residence, relative to the city's population."""
    star = Star(spark, data_dir)
    return origins_by_port_city(star.arrivals, star.labels, star.demographics)


def airports_by_town(airport: DataFrame) -> DataFrame:
    """Count airports per region and ``town`` and pick a representative one, preferring hubs."""
    hub_id = when(col("airport_type") == HUB_TYPE, col("airport_id"))
    return (
        airport.filter(
            isnotnull("airport_id") & (col("municipality") != MISSING_PLACEHOLDER)
        )
        .groupBy("region", normalize_place_name("municipality").alias("town"))
        .agg(
            count_distinct("airport_id").alias("n_airports"),
            coalesce(F.min(hub_id), F.min("airport_id")).alias("airport_id"),
        )
    )


def airports_by_port(
    arrivals: DataFrame, labels: DataFrame, airport: DataFrame
) -> DataFrame:
    """Return each domestic port's air arrivals, city airport count and most likely airport.

    Ports and airports share no code, so the join key is state and normalized city name.
    """
    return (
        get_domestic_ports(labels)
        .withColumns(
            {
                "region": to_region_code("state_code"),
                "town": normalize_place_name("city"),
            }
        )
        .join(airports_by_town(airport), ["region", "town"], "left")
        .join(
            count_by_port(arrivals.filter(col("transportation") == AIR)),
            "port_code",
            "left",
        )
        .select(
            "port_code",
            "city",
            "state_code",
            null_to_zero("n_airports").alias("n_airports"),
            "airport_id",
            null_to_zero("n_arrivals").alias("n_air_arrivals"),
        )
    )


def port_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each port's air arrivals, joined to the airports in its city."""
    star = Star(spark, data_dir)
    return airports_by_port(star.arrivals, star.labels, star.airport)


def compute_interstate_flows(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Count arrivals by port state and destination state; ``net_flow`` subtracts reverse flow."""
    ports = (
        build_port_dimension(labels)
        .select("port_code", col("state_code").alias("port_state"))
        .dropna()
    )
    state_columns = ("port_state", "destination_state")
    flows = (
        count_by_port(arrivals, "arrival_state")
        .join(ports, "port_code")
        .transform(with_pooled_state, labels, "destination_state")
        .groupBy(*state_columns)
        .agg(F.sum("n_arrivals").alias("n_arrivals"))
    )
    n_arrivals = col("n_arrivals")
    bidirectional_total = F.sum(n_arrivals).over(
        Window.partitionBy(least(*state_columns), greatest(*state_columns))
    )
    reverse_flow = when(
        col("port_state") == col("destination_state"), n_arrivals
    ).otherwise(bidirectional_total - n_arrivals)
    return flows.withColumns(
        {
            "share": share_of_group_total("n_arrivals", "port_state"),
            "net_flow": n_arrivals - reverse_flow,
        }
    )


def onward_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitor flows from the entry port's state to the state of their first address."""
    star = Star(spark, data_dir)
    return compute_interstate_flows(star.arrivals, star.labels)


def get_top_flights_by_port(arrivals: DataFrame, limit: int) -> DataFrame:
    """Return each port's top ``limit`` flights by arrivals, with active days and daily peak."""
    flight_key = ("entry_port", "airline", "flight_number")
    air_arrivals = (
        arrivals.filter(col("transportation") == AIR)
        .select(*flight_key, "arrival_date")
        .dropna()
    )
    flights = (
        count_arrivals(air_arrivals, *air_arrivals.columns)
        .groupBy(*flight_key)
        .agg(
            F.sum("n_arrivals").alias("n_arrivals"),
            count("*").cast("int").alias("n_days"),
            F.max("n_arrivals").alias("peak_day_arrivals"),
        )
    )
    sort_order = [desc("n_arrivals"), "airline", "flight_number"]
    top_flights = top_n_per_group(flights, ["entry_port"], sort_order, limit)
    return top_flights.select("entry_port", "rank", *flights.columns[1:])


def busiest_flights_by_port(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Report the flights with the most arrivals at each port."""
    return get_top_flights_by_port(Star(spark, data_dir).arrivals, limit)


def resolve_port_successors(labels: DataFrame) -> DataFrame:
    """Resolve each port's merger chain to ``final_code`` and ``hops``; both null if unresolved."""
    successor = coalesce(
        *(
            when(col("label").rlike(pattern), regexp_extract("label", pattern, 1))
            for pattern in (r"\ACollapsed \(([^)]*)\)", r"\ACollapsed into ([^,]*)")
        )
    )
    nodes = entries(labels, "port").select(
        col("code").alias("node"),
        (col("status") != "collapsed").alias("is_end"),
        successor.alias("target"),
    )
    paths = nodes.select("node").join(resolve_pointer_chains(nodes), "node", "left")
    return paths.toDF("port_code", "final_code", "hops")


def roll_up_to_successor_ports(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each port's arrival count and the total across ports with the same final successor."""
    successor_total = F.sum("n_arrivals").over(Window.partitionBy("final_code"))
    return (
        resolve_port_successors(labels)
        .join(count_by_port(arrivals), "port_code", "left")
        .withColumn("n_arrivals", null_to_zero("n_arrivals"))
        .withColumn("n_final_arrivals", when(isnotnull("final_code"), successor_total))
    )


def resolve_collapsed_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map retired port codes to their final successors and roll up their arrival counts."""
    star = Star(spark, data_dir)
    return roll_up_to_successor_ports(star.arrivals, star.labels)
