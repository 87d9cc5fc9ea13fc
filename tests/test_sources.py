"""Test the source readers on generated files. All data, including malformed input, is synthetic."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from landfall.model.codes import standardize_domains
from landfall.sources import schemas
from landfall.sources.delimited import AIRPORT_FORMAT, CITY_FORMAT
from landfall.sources.extracts import land_extracts, list_extracts, read_extracts
from landfall.sources.labels import parse_labels
from landfall.sources.readers import MalformedLinesError, read_raw, read_source
from landfall.sources.sas7bdat import read_sas7bdat
from tests.comparison import assert_rows, collect_sorted_rows
from tests.raw_data import (
    AIRPORT_HEADER,
    CITY_HEADER,
    SAS_LABELS_TEXT,
    NAN,
    arrival,
    create_df,
    to_line_rows,
)


def write(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


class TestCsv:
    def test_resolves_columns_by_header_name(self, spark, tmp_path):
        text = 'Code,Note,Name\nNA,x," Far, ""Far"" Away\\"\n,y,Åsland\n'
        df = read_source(
            spark, schemas.COUNTRIES_RAW, write(tmp_path / "list.csv", text)
        )
        assert_rows(df, [(' Far, "Far" Away\\', "NA"), ("Åsland", None)])

    def test_unused_quoted_field_does_not_shift_columns(self, spark, tmp_path):
        path = write(tmp_path / "list.csv", 'name,note,code\nA,"",",2"\n')
        assert_rows(read_source(spark, schemas.COUNTRIES_RAW, path), [("A", ",2")])

    def test_embedded_newlines_require_multi_line_option(self, spark, tmp_path):
        path = write(tmp_path / "list.csv", 'name,code\n"Two\nLines",TL\n')
        multi_line_source = replace(schemas.COUNTRIES_RAW, multi_line=True)
        assert_rows(read_source(spark, multi_line_source, path), [("Two\nLines", "TL")])
        with pytest.raises(MalformedLinesError, match="2 broken lines"):
            read_source(spark, schemas.COUNTRIES_RAW, path)

    @pytest.mark.parametrize(
        ("separator", "bad"), [(",", '"Broken,C10'), (";", 'Broken;"C10')]
    )
    def test_quarantines_only_unclosed_quote_line(
        self, spark, tmp_path, caplog, separator, bad
    ):
        valid_rows = [(f"Land {i}", f"C{i}") for i in range(999)]
        lines = [separator.join(row) for row in [("\ufeffName", "Code"), *valid_rows]]
        path = write(
            tmp_path / "list.csv", "\r\n".join([*lines[:11], bad, "", *lines[11:]])
        )
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", 2000)

        source = replace(schemas.COUNTRIES_RAW, separator=separator)
        quarantine_dir = str(tmp_path / "held")
        df = read_source(session, source, path, quarantine_dir)
        assert_rows(df, valid_rows)
        assert df.rdd.getNumPartitions() > 5
        assert_rows(spark.read.parquet(quarantine_dir).select("line_text"), [(bad,)])
        assert "has 1 broken lines" in caplog.text

    def test_inconsistent_column_order_across_files_raises(self, spark, tmp_path):
        write(tmp_path / "a.csv", "name,code\nAlpha,AA\n")
        write(tmp_path / "b.csv", "code,name\nBB,Bravo\n")
        with pytest.raises(ValueError, match="does not have the header"):
            read_source(spark, schemas.COUNTRIES_RAW, str(tmp_path))

    def test_headers_can_contain_spaces_and_hyphens(self, spark, tmp_path):
        path = write(
            tmp_path / "cities.csv", f"{CITY_HEADER}\nAlpha;;2,61;;;;;7;;AA;;\n"
        )
        df = read_source(spark, schemas.DEMOGRAPHICS_RAW, path)
        assert_rows(
            df.select("median_age", "foreign_born", "state_code"), [("2,61", "7", "AA")]
        )

    def test_missing_column_raises(self, spark, tmp_path):
        with pytest.raises(ValueError, match="lacks the columns"):
            read_source(
                spark, schemas.COUNTRIES_RAW, write(tmp_path / "list.csv", "name\nA\n")
            )


class TestStrictLines:
    def test_quarantines_malformed_lines_and_unexpected_headers(self, spark, tmp_path):
        valid = 'K1,,"A ""B"", C", 12 ,NA,US,,,,,"",'
        truncated = "K2,cut"
        unclosed = ',,"A,,,,,,,,,'
        text = "\r\n".join(
            ["not,the,header", valid, "", truncated, unclosed, valid + ","]
        )
        lines_df = create_df(
            spark, schemas.AIRPORT_LINES.schema, to_line_rows(text, "new.csv")
        )
        parsed_df = AIRPORT_FORMAT.read_lines(lines_df, str(tmp_path / "held"))

        assert_rows(
            parsed_df,
            [("new.csv", "K1", None, 'A "B", C', 12, "NA", "US", *[None] * 6)],
        )
        quarantine_df = spark.read.parquet(str(tmp_path / "held")).select(
            "file_name", "line_no", "reason"
        )
        malformed_rows = [("new.csv", line_no, "broken_line") for line_no in (4, 5, 6)]
        assert_rows(
            quarantine_df, [("new.csv", 1, "unexpected_header"), *malformed_rows]
        )

    def test_long_field_is_not_truncated(self, spark, tmp_path):
        name = 'a"b,' * 20_000
        text = AIRPORT_HEADER + '\nK1,,"' + name.replace('"', '""') + '",,,,,,,,,'
        path = write(tmp_path / "long.csv", text)
        assert (
            AIRPORT_FORMAT.read_files(spark, path, str(tmp_path / "held")).first().name
            == name
        )

    def test_read_files_matches_read_lines(self, spark, awkward_dir, tmp_path):
        lines_df = read_raw(spark, awkward_dir, schemas.DEMOGRAPHICS_LINES)
        lines_df = lines_df.replace("unix.csv", "a b+c.csv", subset="file_name")
        text_by_file = {}
        for file_name, _, line in collect_sorted_rows(lines_df):
            text_by_file[file_name] = (
                text_by_file.get(file_name, "\ufeff") + line + "\n"
            )
        for file_name, text in text_by_file.items():
            write(tmp_path / "edition" / file_name, text)

        parsed_df = CITY_FORMAT.read_files(
            spark, str(tmp_path / "edition"), str(tmp_path / "a")
        )
        assert_rows(
            parsed_df,
            collect_sorted_rows(CITY_FORMAT.read_lines(lines_df, str(tmp_path / "b"))),
        )


class TestDictionary:
    @staticmethod
    def parse(spark, text: str, **options):
        return parse_labels(
            create_df(spark, schemas.LABEL_LINES.schema, to_line_rows(text)), **options
        )

    def test_parses_label_entries(self, spark, tmp_path):
        lines_df = read_source(
            spark, schemas.LABEL_LINES, write(tmp_path / "codes.sas", SAS_LABELS_TEXT)
        )
        labels = {
            (domain, code): rest
            for domain, code, *rest in collect_sorted_rows(parse_labels(lines_df))
        }

        assert {domain for domain, _ in labels} == {"country", "port", "mode", "state"}
        assert labels["country", "102"] == ["Val d'Or", "valid"]
        assert labels["country", "0104"] == ["LEADING ZERO", "valid"]
        assert labels["port", "CC"] == ["ÎLE; PIER=B /* kept */, 07", "valid"]
        statuses = [
            labels[key][1]
            for key in (("country", "103"), ("port", "OLD"), ("port", "ZZZ"))
        ]
        assert statuses == ["invalid", "collapsed", "no_code"]
        assert ("mode", "3") in labels
        assert ("mode", "4") not in labels and ("port", "BAD") not in labels

    @pytest.mark.parametrize("block_lines", [1, 7])
    def test_result_is_independent_of_block_size(self, spark, block_lines):
        rng = random.Random(block_lines)
        fragments = [
            "value a",
            "value $b",
            ";",
            "/*",
            "*/",
            "*/ /*",
            "'/*",
            *["{} = 'X'"] * 8,
        ]
        text = (
            "\n".join(rng.choice(fragments).format(i) for i in range(400))
            + SAS_LABELS_TEXT
        )
        expected = collect_sorted_rows(self.parse(spark, text))
        assert len(expected) > 30
        assert_rows(self.parse(spark, text, block_lines=block_lines), expected)

    def test_maps_sas_format_names_to_standard_domains(self, spark):
        labels_df = standardize_domains(
            self.parse(spark, "value $i94prtl\n'AAA' = 'ALPHA, AA'\n;")
        )
        assert_rows(labels_df, [("port", "AAA", "ALPHA, AA", "valid")])


def test_directory_without_sas_files_raises(spark, tmp_path):
    write(tmp_path / "notes.txt", "nothing to decode")
    with pytest.raises(FileNotFoundError, match="no SAS7BDAT file"):
        read_sas7bdat(spark, str(tmp_path), schemas.ARRIVALS_RAW.schema)


def test_landed_extracts_are_listed_in_order_and_track_source_file(spark, tmp_path):
    rows = [arrival(1, i94mon=10), arrival(2, i94mon=NAN), arrival(3, i94mon=2)]
    rows.append(arrival(4, i94yr=None))
    landing = str(tmp_path / "landing")
    land_extracts(create_df(spark, schemas.ARRIVALS_RAW.schema, rows), landing)

    extracts = list_extracts(spark, landing)
    assert [extract[:2] for extract in extracts] == [
        (2016, 2),
        (2016, 10),
        (2016, None),
        (None, 4),
    ]
    file_by_id = dict(
        collect_sorted_rows(
            read_extracts(spark, landing).select("cicid", "source_file")
        )
    )
    assert all(
        extract.path in file_by_id[cicid]
        for cicid, extract in zip((3, 1, 2, 4), extracts)
    )
