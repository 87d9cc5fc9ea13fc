"""Build small raw datasets from literal rows. All names, numbers and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.sources import schemas

NAN, INF = float("nan"), float("inf")

SOURCES = (
    schemas.ARRIVALS_RAW,
    schemas.ARRIVALS_FEED,
    schemas.AIRPORTS_RAW,
    schemas.DEMOGRAPHICS_RAW,
    schemas.COUNTRIES_RAW,
    schemas.REGIONS_RAW,
    schemas.AIRPORT_LINES,
    schemas.DEMOGRAPHICS_LINES,
    schemas.LABEL_LINES,
)

AIRPORT_HEADER = ",".join(schemas.AIRPORT_FIELDS.names)
CITY_HEADER = (
    "City;State;Median Age;Male Population;Female Population;Total Population;"
    "Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count"
)

SAS_LABELS_TEXT = """proc format ;
  7 = 'OUTSIDE ANY LIST'
/* the clerk's note; it mentions
value gate
  1 = 'INSIDE A COMMENT' */
  value country\r
   101 =  'ÅSLAND' \r
   102 =  ' Val d''Or '
   102 =  'A REPEATED CODE'
   103 =  'INVALID: NOWHERE'
   0104 = 'LEADING ZERO'
   105 =  'No Country Code (105)' ;
value $port /* crossing points */
  'AAA'\t=\t'ALPHA, OLD QUAY, AA   '
  'BBB' = 'BRAVO (GATE 2, EAST), BB #ARPT' /* open in summer */
  'BB2' = 'bravo,BB'
  'CC ' = 'ÎLE; PIER=B /* kept */, 07'
  'FFF' = 'FOXTROT, ÅSLAND'
  'NNN' = 'NO COMMA'
  'EEE' = ' , AA'
  'O99' = 'OTHER, 99'
  'OLD' = 'Collapsed (MID) 06/15'
  'MID' = 'Collapsed into NEW, AA'
  'NEW' = 'Collapsed into BBB'
  'LP1' = 'Collapsed (LP2)'
  'LP2' = 'Collapsed (LP1)'
  'LP0' = 'Collapsed (LP1)'
  'DED' = 'Collapsed (GONE)'
  'NOP' = 'Collapsed long ago'
  'ZZZ' = 'No PORT Code (ZZZ)'
  'BAD' = 'UNCLOSED
;
value mode
\t1 = 'Air'
\t2 = 'Sea' /* two
lines */ 3 = 'Land' ; 4 = 'AFTER THE END'
value $state
  'AA'='ALPHA STATE'
  'BB'='BRAVO STATE'
  '07'='SEVENTH'
  'NA'='NOT A NULL'
  '99'='Anywhere Else' ;
run ;"""


def to_sas_date(iso_date: str) -> float:
    """Convert an ISO date to a SAS date (days since 1960-01-01)."""
    return float((date.fromisoformat(iso_date) - date(1960, 1, 1)).days)


def arrival(cicid: float | None, **changes: object) -> dict:
    """Build a raw arrival row from default values and the given column overrides."""
    defaults = {
        "i94yr": 2016,
        "i94mon": 4,
        "i94res": 101,
        "i94port": "AAA",
        "arrdate": to_sas_date("2016-04-15"),
        "i94mode": 1,
        "i94addr": "AA",
        "visatype": "B2",
    }
    return {"cicid": cicid, **defaults, **changes}


def make_feed_row(feed_seq: int, cicid: float | None, **changes: object) -> dict:
    """Build an arrivals feed row with the given sequence number and column overrides."""
    return {
        "feed_seq": feed_seq,
        "received_at": datetime(2017, 1, 1),
        **arrival(cicid, **changes),
    }


def create_arrow_table(schema: StructType, rows: list[dict | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_raw_folder(raw_dir: Path, **rows: list[dict | tuple]) -> str:
    """Write each source's rows to Parquet and return the directory. Omitted sources are empty."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        table = create_arrow_table(source.schema, rows.get(source.name, []))
        pq.write_table(table, source.path_in(str(raw_dir)))
    return str(raw_dir)


def to_line_rows(text: str, *file_name: str) -> list[tuple]:
    """Split text into (line number, line) rows, optionally prefixed with a file name."""
    return [
        (*file_name, line_number, line)
        for line_number, line in enumerate(text.split("\n"), 1)
    ]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list]:
    """Generate rows for every source from small pools of edge-case values to force collisions."""
    rng = random.Random(seed)
    arrivals = [_generate_edge_case_arrival(rng) for _ in range(400)]
    updated_arrivals = [row | {"matflag": "X", "i94mon": 12} for row in arrivals[:20]]
    feed_ids = [None, 1, *range(130, 190)]
    feed = [
        _generate_edge_case_arrival(rng) | {"cicid": rng.choice(feed_ids)}
        for _ in range(150)
    ]
    feed += [row | {"matflag": "X"} for row in feed[-40:]]
    timestamps = (
        datetime(2016, 12, 29) + timedelta(hours=rng.randrange(120)) for _ in feed
    )
    feed = [
        row | {"feed_seq": 30_000 * index - 100_000, "received_at": received_at}
        for index, (row, received_at) in enumerate(zip(feed, timestamps))
    ]
    feed += rng.choices(feed, k=30)
    rng.shuffle(feed)
    airports = [_generate_edge_case_airport(rng) for _ in range(120)]
    cities = [_generate_edge_case_city(rng) for _ in range(120)]
    new_airports = airports[:80] + [_generate_edge_case_airport(rng) for _ in range(20)]
    new_cities = [
        row
        for row in (_generate_edge_case_city(rng) for _ in range(60))
        if row[9] != "BB"
    ]
    return {
        "arrivals_raw": arrivals
        + updated_arrivals
        + [r for r in arrivals[:60] if r["i94mon"] != 2],
        "arrivals_feed": feed,
        "airports_raw": airports + airports[:9],
        "demographics_raw": cities + cities[:9],
        "airport_lines": _to_csv_line_rows(AIRPORT_HEADER, new_airports, ","),
        "demographics_lines": _to_csv_line_rows(CITY_HEADER, new_cities, ";"),
        "label_lines": to_line_rows(SAS_LABELS_TEXT)[::-1],
        "countries_raw": [
            ("Union, The", "US"),
            ("Another Union", "US"),
            (" åsland ", "NA"),
            ("Åsland", "AS"),
            ("Åsland", "AS"),
            ("VAL D'OR", None),
            ('#"Quoted"\\', " X"),
            ("Two\r\nLines\r", "TL"),
            ("", ""),
            (None, None),
        ],
        "regions_raw": [
            ("US-AA", "Alpha", "US"),
            ("US-AA", "Alpha", "US"),
            ("US-AA", "Álpha", "US"),
            ("US-BB-1", None, "US"),
            ("US-07", "\U0001f5fd", "US"),
            ("US-", "￮", "US"),
            ("US", "", "US"),
            (None, "No Code", "US"),
            ("US-CC", "Lower Case", "us"),
        ],
    }


def _generate_edge_case_arrival(rng: random.Random) -> dict:
    iso_dates = [
        "2015-11-30",
        "2015-12-28",
        "2016-01-01",
        "2016-02-29",
        "2016-03-01",
        "2016-04-25",
    ]
    iso_dates += ["2016-12-03", "2016-12-31", "2017-01-01", "2022-01-01", "2022-01-02"]
    typical_dates = [
        to_sas_date(iso_date) + fraction
        for iso_date in iso_dates
        for fraction in (0, 0.75)
    ]
    edge_case_dates = [
        None,
        NAN,
        INF,
        -INF,
        0,
        0.9,
        -0.5,
        -715509,
        -715509.5,
        2936549.5,
        2936550,
        1e300,
    ]
    choices = {
        "cicid": [
            None,
            NAN,
            2.0**63,
            -(2.0**63),
            -0.5,
            3e9 + 0.5,
            *[1] * 20,
            *range(160),
        ],
        "i94yr": [2016, 2016.5, 2016, 2016, None, NAN],
        "i94mon": [1, 2, 1e10],
        "i94res": [101, 101, 101.9, 102, 103, 104, -1, None, NAN, 2.0**31],
        "i94port": [
            "AAA",
            "AAA",
            "BBB",
            "BB2",
            "CC",
            "CC ",
            "aaa",
            "OLD",
            "LP1",
            "EEE",
            "",
            None,
        ],
        "arrdate": typical_dates * 3 + edge_case_dates,
        "i94mode": [1, 1, 1, 2, 3, 9, 0, -0.0, None, NAN],
        "i94addr": [
            "AA",
            "AA",
            "BB",
            "07",
            "NA",
            "99",
            "aa",
            "AA ",
            "*/",
            "a=b%2F+é",
            "",
            None,
        ],
        "depdate": typical_dates + edge_case_dates,
        "i94bir": [-1, 0, 9.5, 35, 119, 120, None, NAN],
        "i94visa": [1, 2, 3, 4, None],
        "dtadfile": [
            "20161227",
            "20161230",
            "20160230",
            "2016-1",
            "00000101",
            "20161230\n",
            None,
        ],
        "dtaddto": [
            "03012016",
            "12302016",
            "12312016",
            "10101582",
            "02302016",
            " 3012016",
            "OPEN",
        ],
        "gender": ["M", "F", "m", "X", "", None],
        "insnum": [None] * 90 + ["", "", "7", "07", " 7", "12"],
        "airline": ["XY", "XY", "NA", "", None],
        "admnum": [None, NAN, 0, 0.5, -3, 1e19] * 40 + [*range(1, 90), 7.5],
        "fltno": ["00123", "123", ' "1,2"\\ ', "a\nb", "\U0001f6eb", "￮", "", None],
        "visatype": ["B2", "B2", "b2", "NaN", "", None],
        "i94cit": [101, 101, 102, 103.5, None, NAN],
        "biryear": [1980, 1981, 2016, -(2.0**31), None],
    }
    return {column: rng.choice(values) for column, values in choices.items()}


def _generate_edge_case_airport(rng: random.Random) -> tuple:
    coordinates = f"{rng.uniform(-180, 180)}, {rng.uniform(-90, 90)}"
    edge_case_coordinates = [
        "179.9, 52",
        "-180,52.1",
        " +1e1 , .5, 7",
        "5., 90",
        "52, 179",
        "1.0",
        "abc,1",
        ",2",
    ]
    edge_case_coordinates += [
        "NaN, Infinity",
        "1d, 0x10",
        "1e999,\t1",
        "-0.0, 0",
        "",
        None,
    ]
    choices = (
        [None, "", *(f"K{number}" for number in range(70))],
        ["major_hub", "major_hub", "helipad", "", None],
        ['"Côte", North\\', " padded ", "NA", "", None],
        ["12", " -7 ", "1,250", "2147483648", "1.0", None],
        ["NA"],
        ["US"] * 12 + ["us", "US ", None],
        ["US-AA", "US-BB", "US-07", "007", "US-U/0", "", None],
        [
            "Bravo",
            " BRAVO ",
            "Alpha, Old Quay",
            "île; pier=b /* kept */",
            "NA",
            "",
            None,
        ],
        [None],
        [None],
        [""],
        [coordinates] * 20 + edge_case_coordinates,
    )
    return tuple(map(rng.choice, choices))


def _generate_edge_case_city(rng: random.Random) -> tuple:
    population_counts = [str(rng.randrange(1, 9000)) for _ in range(12)]
    population_counts += [
        " +12 ",
        "12,400",
        "n/a",
        "-5",
        "1.0",
        "2147483647",
        "2147483648",
        "",
        None,
    ]
    decimals = [f"{rng.uniform(1, 60):.1f}" for _ in range(8)]
    decimals += [" 3e1 ", "2,61", "NaN", "-0", None]
    choices = (
        [
            "Bravo",
            " bravo ",
            "Alpha, Old Quay",
            'Semi;"colon"',
            "Delta",
            "Echo",
            "",
            None,
        ],
        ["State"],
        decimals,
        *[population_counts] * 5,
        decimals,
        ["AA", "BB", "07", "aa", "ZZ", "*/", "NA", "", None],
        ["First", "Second", "Third", "", None],
        population_counts,
    )
    return tuple(map(rng.choice, choices))


def _to_csv_line_rows(header: str, rows: list[tuple], separator: str) -> list[tuple]:
    def format_field(value: str | None) -> str:
        needs_quotes = value == "" or (value and (separator in value or '"' in value))
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    valid_lines = [separator.join(map(format_field, row)) for row in rows]
    base_line = separator.join("x" * 12)
    malformed_lines = [
        "",
        " ",
        base_line[2:],
        base_line + separator,
        f'"{base_line}',
        f'a"b{base_line}',
        f'"a"{base_line}',
    ]
    midpoint = len(valid_lines) // 2
    unix_text = "\n".join(
        [header, *valid_lines[:midpoint], *malformed_lines, valid_lines[0]]
    )
    windows_text = "\r\n".join(
        [header, *valid_lines[midpoint:], "", base_line + "\r", ""]
    )
    return to_line_rows(unix_text, "unix.csv") + to_line_rows(
        windows_text, "windows.csv"
    )
