"""Label lookups for the coded arrivals columns, based on the code dictionary."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
)

from landfall.functions.text import empty_to_null

# Maps each coded column to its domain in the code dictionary.
DOMAINS = {
    "residency": "country",
    "entry_port": "port",
    "transportation": "mode",
    "arrival_state": "state",
}

# Maps list names in the dictionary published with the monthly extracts to standard domain names.
PUBLISHED_LISTS = {
    "i94cntyl": "country",
    "i94prtl": "port",
    "i94model": "mode",
    "i94addrl": "state",
}

# Travel purposes are not included in the code dictionary.
PURPOSES = {1: "Business", 2: "Pleasure", 3: "Student"}

AIR, SEA, LAND = 1, 2, 3
OTHER_STATE = "99"


def standardize_domains(labels: DataFrame) -> DataFrame:
    """Replace the published list names with the domain names used by reports."""
    return labels.replace(PUBLISHED_LISTS, subset="domain")


def entries(labels: DataFrame, domain: str) -> DataFrame:
    """Return one domain's entries, each with a unique ``code``, a ``label`` and a ``status``."""
    return labels.filter(col("domain") == domain).drop("domain")


def with_label(
    rows: DataFrame,
    labels: DataFrame,
    column: str,
    name: str,
    domain: str | None = None,
) -> DataFrame:
    """Add the label of a coded column as ``name``; null for a null or unknown code."""
    lookup_df = (
        entries(labels, domain or DOMAINS[column])
        .select("code", "label")
        .toDF("_code", name)
    )
    return rows.join(
        lookup_df, col(column).cast("string") == col("_code"), "left"
    ).drop("_code")


def with_pooled_state(rows: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Add ``arrival_state`` as ``name``, mapping null and unknown codes to ``OTHER_STATE``."""
    state_or_other = when(col(name).isNull(), OTHER_STATE).otherwise(
        col("arrival_state")
    )
    return with_label(rows, labels, "arrival_state", name).withColumn(
        name, state_or_other
    )


def purpose_name() -> Column:
    """Map the ``travel_purpose`` code to its name."""
    purpose = col("travel_purpose")
    return coalesce(*(when(purpose == code, name) for code, name in PURPOSES.items()))


def unpivot_codes(columns: Iterable[str]) -> Column:
    """Unpivot coded columns into rows of ``column_name``, ``domain`` and ``code``."""
    code_structs = (
        struct(
            lit(column).alias("column_name"),
            lit(DOMAINS[column]).alias("domain"),
            col(column).cast("string").alias("code"),
        )
        for column in columns
    )
    return inline(array(*code_structs))


def build_port_dimension(labels: DataFrame) -> DataFrame:
    """Build the port dimension, parsing labels like ``DOVER #ARPT, DE (BPS)`` into city and area.

    ``state_code`` is set where the area is a state, and is null for foreign ports.
    """
    cleaned_label = regexp_replace("label", r"\([^)]*\)|#[A-Za-z]*", "")
    location = when(col("status") == "valid", cleaned_label)
    area_pattern = r",([^,]*)\z"
    ports_df = entries(labels, "port").select(
        col("code").alias("port_code"),
        "label",
        "status",
        empty_to_null(trim(regexp_replace(location, area_pattern, ""))).alias("city"),
        empty_to_null(trim(regexp_extract(location, area_pattern, 1))).alias("area"),
    )
    states_df = entries(labels, "state").select(col("code").alias("state_code"))
    join_condition = (col("area") == col("state_code")) & (
        col("state_code") != OTHER_STATE
    )
    return ports_df.join(states_df, join_condition, "left")
