"""Explicit schemas for all raw sources. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from landfall.storage import files

_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (
        BooleanType(),
        DateType(),
        DoubleType(),
        IntegerType(),
        LongType(),
        StringType(),
        TimestampNTZType(),
    )
}


def schema_of(**columns: str) -> StructType:
    """Build a nullable schema from column names and SQL type names, without a SparkSession."""
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in columns.items()]
    )


@dataclass(frozen=True)
class Source:
    """A raw source definition: its schema, default file format and separator for text files.

    ``multi_line`` allows line breaks inside quoted values. Each such file is read by a single task,
    and an unmatched quote is indistinguishable from a long value, so use it only for trusted exports.
    """

    name: str
    schema: StructType
    file_format: str = "parquet"
    separator: str = ","
    multi_line: bool = False

    def path_in(self, data_dir: str) -> str:
        """Return the path of this source's Parquet copy in the raw data directory."""
        return files.join(data_dir, f"{self.name}.parquet")


# Monthly extract columns, in file order. SAS stores every number as a double.
ARRIVALS_RAW = Source(
    "arrivals_raw",
    schema_of(
        cicid="double",
        i94yr="double",
        i94mon="double",
        i94cit="double",
        i94res="double",
        i94port="string",
        arrdate="double",
        i94mode="double",
        i94addr="string",
        depdate="double",
        i94bir="double",
        i94visa="double",
        count="double",
        dtadfile="string",
        visapost="string",
        occup="string",
        entdepa="string",
        entdepd="string",
        entdepu="string",
        matflag="string",
        biryear="double",
        dtaddto="string",
        gender="string",
        insnum="string",
        airline="string",
        admnum="double",
        fltno="string",
        visatype="string",
    ),
)

ARRIVALS_FEED = Source(
    "arrivals_feed",
    StructType(
        [
            *schema_of(feed_seq="bigint", received_at="timestamp_ntz"),
            *ARRIVALS_RAW.schema,
        ]
    ),
)

# Columns of the published airport and city datasets, in file order, with their target types.
AIRPORT_FIELDS = schema_of(
    ident="string",
    type="string",
    name="string",
    elevation_ft="int",
    continent="string",
    iso_country="string",
    iso_region="string",
    municipality="string",
    gps_code="string",
    iata_code="string",
    local_code="string",
    coordinates="string",
)
CITY_FIELDS = schema_of(
    city="string",
    state="string",
    median_age="double",
    male_population="int",
    female_population="int",
    total_population="int",
    number_of_veterans="int",
    foreign_born="int",
    average_household_size="double",
    state_code="string",
    race="string",
    count="int",
)


def _string_schema(*names: str) -> StructType:
    return schema_of(**dict.fromkeys(names, "string"))


AIRPORTS_RAW = Source("airports_raw", _string_schema(*AIRPORT_FIELDS.names), "csv")
DEMOGRAPHICS_RAW = Source(
    "demographics_raw", _string_schema(*CITY_FIELDS.names), "csv", ";"
)
COUNTRIES_RAW = Source("countries_raw", _string_schema("name", "code"), "csv")
REGIONS_RAW = Source(
    "regions_raw", _string_schema("code", "subdivision_name", "country_code"), "csv"
)

_FILE_LINES_SCHEMA = schema_of(file_name="string", line_no="bigint", line_text="string")
AIRPORT_LINES = Source("airport_lines", _FILE_LINES_SCHEMA)
DEMOGRAPHICS_LINES = Source("demographics_lines", _FILE_LINES_SCHEMA)
LABEL_LINES = Source(
    "label_lines", schema_of(line_no="bigint", line_text="string"), "text"
)
