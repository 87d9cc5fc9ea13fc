"""Definitions of the six lake tables: schema, key, storage layout and source."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.model.arrivals import arrival_rows
from landfall.model.calendar import calendar_rows
from landfall.model.demographics import demographics_rows
from landfall.model.places import airport_rows, country_rows, region_rows
from landfall.sources import schemas
from landfall.sources.schemas import Source, schema_of


@dataclass(frozen=True)
class Table:
    """A table definition. ``columns`` maps each column name to its SQL type and description.

    ``build`` takes the ``source`` DataFrame, or the Spark session if the table has no source.
    """

    name: str
    key: str
    columns: Mapping[str, tuple[str, str]]
    build: Callable[..., DataFrame]
    source: Source | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """Column names mapped to their SQL types, in schema order."""
        return {
            name: sql_type for name, (sql_type, _description) in self.columns.items()
        }

    @property
    def schema(self) -> StructType:
        """The table's Spark schema."""
        return schema_of(**self.types)

    def meaning_of(self, column: str) -> str:
        """Return the analyst-facing description of a column."""
        _sql_type, description = self.columns[column]
        return description

    def plus(self, **columns: tuple[str, str]) -> Self:
        """Return a copy with additional columns, which read as null in files that lack them."""
        return replace(self, columns={**self.columns, **columns})

    def derive(
        self, spark: SparkSession, read_source: Callable[[Source], DataFrame]
    ) -> DataFrame:
        """Build the table from the raw input loaded by ``read_source``."""
        build_input = read_source(self.source) if self.source else spark
        return self.build(build_input).select(*self.columns)


AIRPORT = Table(
    name="airport",
    key="airport_id",
    columns={
        "airport_id": (
            "string",
            "Identifier in the airport list; not an entry port code",
        ),
        "airport_name": ("string", "Name as listed"),
        "airport_type": ("string", "Kind of airport, from helipad to hub"),
        "region": ("string", "Full code of the state; joins region.country_state"),
        "municipality": ("string", "Town served, or NA if unknown"),
        "coordinate_x": ("double", "Longitude in degrees"),
        "coordinate_y": ("double", "Latitude in degrees"),
    },
    build=airport_rows,
    source=schemas.AIRPORTS_RAW,
    partition_by=("region",),
)

COUNTRY = Table(
    name="country",
    key="country_name",
    columns={
        "country_name": ("string", "Short name in English"),
        "country_code": ("string", "Two-letter ISO code; not a residence code"),
    },
    build=country_rows,
    source=schemas.COUNTRIES_RAW,
)

REGION = Table(
    name="region",
    key="country_state",
    columns={
        "state_name": ("string", "Name of the state or territory"),
        "state_code": ("string", "Short code, as arrivals and demographics use it"),
        "country_code": ("string", "The host country; joins country.country_code"),
        "country_state": ("string", "Full ISO code, made of country and state"),
    },
    build=region_rows,
    source=schemas.REGIONS_RAW,
)

DEMOGRAPHICS = Table(
    name="demographics",
    key="id",
    columns={
        "id": ("bigint", "Surrogate key, the same in every build"),
        "city_name": ("string", "The city, which has one row per race; NA if unknown"),
        "state_code": ("string", "The city's state; joins region.state_code"),
        "median_age": (
            "double",
            "Median age of all the city's residents; 0 if unknown",
        ),
        "male_population": ("int", "Men and boys in the whole city; 0 if unknown"),
        "female_population": ("int", "Women and girls in the whole city; 0 if unknown"),
        "total_population": ("int", "Residents of the whole city; 0 if unknown"),
        "foreign_born": (
            "int",
            "Residents of the whole city born abroad; 0 if unknown",
        ),
        "avg_household_size": (
            "double",
            "People per household in the whole city; 0 if unknown",
        ),
        "race": ("string", "The group that this row counts; groups overlap"),
        "race_population": ("int", "The city's residents in that group; 0 if unknown"),
    },
    build=demographics_rows,
    source=schemas.DEMOGRAPHICS_RAW,
    partition_by=("state_code",),
)

ARRIVALS = Table(
    name="arrivals",
    key="immi_id",
    columns={
        "immi_id": ("bigint", "Record number; sources sometimes omit or repeat it"),
        "residency": (
            "int",
            "Country of residence, from the dictionary's country list",
        ),
        "entry_port": ("string", "Place of entry, from the dictionary's port list"),
        "arrival_date": ("date", "Day of entry; joins calendar.date"),
        "transportation": ("int", "1 air, 2 sea, 3 land, 9 not reported"),
        "arrival_state": (
            "string",
            "State of the first address; joins region.state_code",
        ),
        "departure_date": ("date", "Day of exit, or 1960-01-01 if none is on record"),
        "age": ("int", "Years of age at entry"),
        "travel_purpose": ("int", "1 business, 2 pleasure, 3 student"),
        "birth_year": ("int", "Year in which the traveller was born"),
        "gender": ("string", "Mostly M or F"),
        "airline": ("string", "Carrier code"),
        "flight_number": ("string", "Flight as filed, with its leading zeros"),
        "visa_type": ("string", "Class of admission"),
    },
    build=arrival_rows,
    source=schemas.ARRIVALS_RAW,
    partition_by=("residency", "arrival_state"),
    sort_by=("arrival_date",),
)

# The arrivals schema used for monthly updates.
PUBLISHED_ARRIVALS = ARRIVALS.plus(
    first_delivery=("int", "The update that first brought the row")
)

CALENDAR = Table(
    name="calendar",
    key="date",
    columns={
        "date": ("date", "One row for every day that the lake covers"),
        "day": ("int", "Day of the month"),
        "week": (
            "int",
            "ISO week, which around New Year may be the neighbouring year's",
        ),
        "month": ("int", "1 for January to 12 for December"),
        "year": ("int", "Calendar year"),
        "weekday": ("int", "1 for Sunday to 7 for Saturday"),
    },
    build=calendar_rows,
    partition_by=("month",),
)

TABLES = (AIRPORT, COUNTRY, REGION, DEMOGRAPHICS, ARRIVALS, CALENDAR)
