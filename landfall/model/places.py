"""The airport, country and region dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from landfall.functions.numbers import parse_double
from landfall.functions.text import empty_to_null, fill_missing_text, split_part
from landfall.operators.repeats import distinct_rows

HOST_COUNTRY = "US"
HUB_TYPE = "major_hub"


def airport_rows(raw: DataFrame) -> DataFrame:
    """Return host country airports. ``coordinate_x`` is longitude and ``coordinate_y`` latitude."""
    longitude, latitude = (
        parse_double(split_part("coordinates", ",", index)) for index in (0, 1)
    )
    return _select_distinct(
        raw.filter(col("iso_country") == HOST_COUNTRY),
        airport_id=empty_to_null("ident"),
        airport_name=empty_to_null("name"),
        airport_type=empty_to_null("type"),
        region=empty_to_null("iso_region"),
        municipality=fill_missing_text("municipality"),
        coordinate_x=longitude,
        coordinate_y=latitude,
    )


def country_rows(raw: DataFrame) -> DataFrame:
    """Return the distinct pairs of country name and two-letter code."""
    return _select_distinct(
        raw, country_name=empty_to_null("name"), country_code=empty_to_null("code")
    )


def region_rows(raw: DataFrame) -> DataFrame:
    """Return the host country's states with their full (``US-IA``) and short (``IA``) codes."""
    return _select_distinct(
        raw.filter(col("country_code") == HOST_COUNTRY),
        state_name=empty_to_null("subdivision_name"),
        state_code=split_part("code", "-", 1),
        country_code=col("country_code"),
        country_state=empty_to_null("code"),
    )


def to_region_code(state_code_col: str) -> Column:
    """Build the full region code by prefixing a state code with the host country."""
    return concat(lit(f"{HOST_COUNTRY}-"), state_code_col)


def build_state_name_lookup(
    region_df: DataFrame, country_df: DataFrame, key_col: str
) -> DataFrame:
    """Return ``state_name`` and ``country_name`` for each value of the region column ``key_col``.

    Both dimensions may contain duplicate codes. Taking the minimum name leaves one row per key, so
    joining to the result never fans out fact rows.
    """
    host_country_df = country_df.filter(col("country_code") == HOST_COUNTRY).agg(
        F.min("country_name")
    )
    return (
        region_df.groupBy(key_col)
        .agg(F.min("state_name").alias("state_name"))
        .withColumn("country_name", host_country_df.scalar())
    )


def _select_distinct(raw: DataFrame, **columns: Column) -> DataFrame:
    return distinct_rows(raw.withColumns(columns).select(*columns))
