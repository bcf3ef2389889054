"""Tests for text, CSV and JSON file sources. The malformed lines are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tallymill.jobs import feeds, foods, prices
from tallymill.operators.parsing import parse_csv_line
from tallymill.session import session_setting
from tallymill.sources.delimited import (
    TextLayout,
    read_csv,
    read_warehouse_text,
    write_csv,
)
from tallymill.sources.inferred import read_inferred_csv
from tallymill.sources.json import read_json_documents, read_json_lines
from tallymill.sources.text import read_mapping, read_numbered_lines, scan_text
from tests.helpers import INF, in_order, get_physical_plan, rows, table


@pytest.fixture
def file_of(tmp_path):
    def write(*lines: str, name: str = "input.txt") -> str:
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
        return str(tmp_path / name)

    return write


@pytest.fixture
def tiny_blocks(spark):
    """Lower the maximum partition size so that each file is split across many tasks."""
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "100"):
        yield


def test_scan_text_reads_multiple_paths_and_skips_blank_lines(spark, file_of):
    paths = file_of("a", " \t", "", name="one") + "," + file_of("b\rc", name="two")
    assert rows(scan_text(spark, paths)) == [("a",), ("b",), ("c",)]
    assert rows(scan_text(spark, paths, line_end="\n")) == [("a",), ("b\rc",)]
    with pytest.raises(ValueError, match="blank"):
        scan_text(spark, paths + ", ")


@pytest.mark.usefixtures("tiny_blocks")
def test_preserves_physical_line_numbers_across_file_splits(spark, file_of, tmp_path):
    lines = ["" if i % 9 == 0 else f"line {i}" for i in range(150)]
    file_of(*lines)
    (tmp_path / "zipped.txt.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert rows(numbered_df, "line_no", "line_text") == sorted(
            list(enumerate(lines)) * 2
        )
    assert "FileScan text" in get_physical_plan(numbered_df)


@pytest.mark.usefixtures("tiny_blocks")
def test_read_mapping_keeps_last_valid_line_per_key(spark, file_of, tmp_path):
    file_of(*[f"k\t{i}" for i in range(120)], "old\t1", name="a.tsv")
    file_of("old\t2\t\t", "old\t", "old\t3\t4", "\tno key", ' k\t"x', name="b.tsv")
    expected = [("", "no key", 1), (" k", '"x', 1), ("k", "119", 120), ("old", "2", 2)]
    assert rows(read_mapping(spark, str(tmp_path))) == expected


def test_read_mapping_accepts_empty_file_and_rejects_missing_file(
    spark, file_of, tmp_path
):
    assert rows(read_mapping(spark, file_of())) == []
    with pytest.raises(AnalysisException):
        read_mapping(spark, str(tmp_path / "absent"))


def make_random_texts(alphabet: str, count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(count)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [*make_random_texts('a|" \\\n\r\té#,', 600), None, "x" * 100_000]
    records = list(zip(texts, reversed(texts), range(len(texts))))
    df = table(spark, "a string, b string, n int", records)
    path = str(tmp_path / "out")
    write_csv(df, path, separator="|", null="NULL")
    reloaded_df = read_csv(
        spark,
        path,
        df.schema,
        separator="|",
        null="NULL",
        multiline=True,
        line_end="\n",
    )
    assert rows(reloaded_df) == in_order(records)


def test_write_csv_applies_dialect_and_does_not_overwrite_output(spark, tmp_path):
    df = table(
        spark,
        "a string, d date, unused int",
        [('x|"y"', date(2012, 4, 1), 1), (None, None, 2)],
    )
    write_csv(
        df.coalesce(1),
        str(tmp_path / "out"),
        separator="|",
        null="NULL",
        columns=["d", "a"],
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_text() == 'd|a\n2012-04-01|"x|""y"""\nNULL|NULL\n'
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(df, str(tmp_path / "out"))


def test_read_csv_selects_columns_by_position(spark, file_of):
    path = file_of(
        "A,28-01-2011, ,344.17,9",
        "B,31-02-2011, ,1,9",
        "C,01-02-2011, ,high,9",
        "D,02-02-2011,,,9",
    )
    options = {"header": False, "positions": [3, 1], "date_layout": "dd-MM-yyyy"}
    selected_df = read_csv(spark, path, "price double, day date", **options)
    assert rows(selected_df) == [(None, date(2011, 2, 2)), (344.17, date(2011, 1, 28))]


def test_readers_handle_lf_and_crlf_line_endings(spark, file_of):
    path = file_of("t,n\r", "a,1\r", "b,2")
    assert rows(read_csv(spark, path, "t string, n int")) == [("a", 1), ("b", 2)]
    assert rows(read_mapping(spark, file_of("7\tgame\r"))) == [("7", "game", 1)]


def test_positional_selection_parses_scientific_notation(spark, tmp_path):
    values = [(0.0001,), (5.0,), (21144800.0,)]
    write_csv(table(spark, "x double", values), str(tmp_path / "out"))
    assert (
        rows(read_csv(spark, str(tmp_path / "out"), "y double", positions=[0]))
        == values
    )


def test_drops_malformed_records_regardless_of_column_pruning(spark, file_of):
    records = read_csv(
        spark, file_of("a,b", "1,2", "3,x", "4", "5,6,7"), "a int, b int"
    )
    assert (records.count(), rows(records, "a"), rows(records)) == (1, [(1,)], [(1, 2)])


def test_read_csv_resolves_columns_by_name_and_rejects_header_mismatch(
    spark, file_of, tmp_path
):
    assert rows(read_csv(spark, file_of(",b,a", "0,1,2"), "a int, b int")) == [(2, 1)]
    path = file_of("b,other,a", "1,x,2")
    assert rows(read_csv(spark, path, "a int, b int")) == [(2, 1)]
    with pytest.raises(ValueError, match="lacks the column.* c"):
        read_csv(spark, path, "a int, c int")
    file_of("a,other,b", "1,x,2", name="swapped.txt")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_infers_merged_schema_across_files_with_different_layouts(
    spark, file_of, tmp_path
):
    file_of("n,x,big,note,day,none", '1,2,1,"a\r\n""b"",",2015-01-02,NA', name="a.csv")
    file_of(
        "note,big,x,n\r",
        ' 7,9223372036854775808,-inf,"NaN"\r',
        '"c\r\nd\ne",,1e3,-4\r',
        name="b c.csv",
    )
    df = read_inferred_csv(spark, str(tmp_path), ["day"])
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "date",
        "string",
    ]
    assert rows(df) == [
        (None, -INF, 2.0**63, " 7", None, None),
        (-4, 1000.0, None, "c\r\nd\ne", None, None),
        (1, 2.0, 1.0, 'a\r\n"b",', date(2015, 1, 2), None),
    ]


def test_parse_csv_line_matches_csv_module_and_rejects_invalid_quoting(spark):
    texts = make_random_texts('a," \\', 300)
    records = [texts[i : i + 3] for i in range(0, len(texts), 3)] + [
        ['x"' * 50_000],
        ["a,"] * 20_000,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    malformed = ['a,"b', 'a,"b"c', 'a"b,c', '"a"" ,b']
    lines = table(
        spark,
        "line string",
        [(line,) for line in [*buffer.getvalue().splitlines(), *malformed]],
    )
    assert [
        row[0] for row in lines.select(parse_csv_line("line")).collect()
    ] == records + [None] * len(malformed)


@pytest.mark.usefixtures("tiny_blocks")
def test_tips_layout_skips_preamble_in_each_file_and_applies_null_markers(
    spark, file_of, tmp_path
):
    preamble = [
        "# " + "remark " * 30,
        "total_bill,tip,sex,smoker,day,time,size,message",
        "",
        "0,0,M,No,Sun,L,1,x",
    ]
    file_of(*preamble, '"1.5",NA,foo,"",Sun, L ,2,"foo"', "1,2,too,few", name="a.csv")
    file_of(
        *preamble,
        'ten,-1,na,NULL,Sun,L,3000000000,"a, ""b"" \\"',
        '1,1,M,No,Sun,L,2,"cut',
        name="b.csv",
    )
    assert rows(feeds.TIPS_LAYOUT.read(spark, str(tmp_path))) == [
        (None, -1, "na", None, "Sun", "L", None, 'a, "b" \\'),
        (1.5, None, "foo", None, "Sun", " L ", 2, None),
    ]


def test_text_layout_supports_custom_line_ending_and_date_format(spark, file_of):
    layout = TextLayout(
        "day date, n int",
        separator=";",
        header=True,
        date_layout="dd.MM.yyyy",
        line_end="\r\n",
    )
    assert rows(layout.read(spark, file_of("day;n\r", "24.12.2015;3\r"))) == [
        (date(2015, 12, 24), 3)
    ]


def test_parses_movies_and_adds_genre_indicators(spark, file_of):
    path = file_of(
        '1::"A": b::Drama||drama|Drama',
        "2:::x::",
        "x3::bad id::War",
        "4::two",
        "5::a::b::four",
    )
    movies = feeds.with_genre_indicators(
        feeds.parse_movies(feeds.MOVIES_LAYOUT.read(spark, path))
    )
    assert movies.columns[-2:] == ["Genre_Drama", "Genre_drama_2"]
    assert rows(movies) == [
        (1, '"A": b', ["Drama", "drama"], [1, 1], 1, 1),
        (2, ":x", [], [0, 0], 0, 0),
    ]


def test_parses_and_unpivots_quarterly_macro_indicators(spark, file_of):
    path = file_of(
        "x 2000 1 1 1 1",
        " \tA  2004\t2 1.5 NA -2 ",
        "B 2004 5 1 1 1",
        "C 1899 1 1 1 1",
        "D 2004 1 1 1",
    )
    expected = [
        ("A", date(2004, 6, 30), "realgdp", 1.5),
        ("A", date(2004, 6, 30), "unemp", -2),
    ]
    assert (
        rows(feeds.unpivot_macro_indicators(feeds.MACRO_LAYOUT.read(spark, path)))
        == expected
    )


def test_warehouse_text_reads_missing_and_invalid_fields_as_null(spark, file_of):
    path = file_of(
        '1\x01"a", b',
        "2\x01",
        "3",
        "4\x01\\N",
        "\\N\x01c\x01more",
        "k5\x01d",
        "9999999999\x01e",
        " ",
        "",
    )
    expected = [
        (1, '"a", b'),
        (2, ""),
        (3, None),
        (4, None),
        (None, "c"),
        (None, "d"),
        (None, "e"),
        (None, None),
    ]
    assert rows(
        read_warehouse_text(spark, path, StructType.fromDDL(feeds.PAIRS_SCHEMA))
    ) == in_order(expected)


def test_invalid_price_row_does_not_replace_earlier_bar(spark, file_of):
    invalid_lines = [
        "2,A,03-01-2011,1,2,1,oops,5",
        "3,A,03-01-2011,1,2,1,0,5",
        "4,A,2011-01-03,1,2,1,9,5",
        "5,A",
    ]
    path = file_of(
        "1,A,03-01-2011,1,2,3,4,NaN", *invalid_lines, "6,,03-01-2011,1,1,1,1,1"
    )
    assert rows(prices.read_bar_files(spark, path)) == [
        ("A", date(2011, 1, 3), 0, 1, 2, 3, 4, None)
    ]


def test_unclosed_quote_drops_only_the_affected_bar(spark, file_of):
    path = file_of(
        "1,A,03-01-2011,1,1,1,1,1",
        '2,B,03-01-2011,"1,1,1,1,1',
        "3,C,03-01-2011,1,1,1,1,1",
    )
    assert rows(prices.read_bar_files(spark, path), "symbol") == [("A",), ("C",)]


def test_reads_json_lines_with_explicit_or_inferred_schema(spark, file_of):
    valid_lines = ['{"name":"Ana"}', '{"name":"Bo","age":30}', '{"name":"Cy","age":19}']
    inferred_df = read_json_lines(spark, file_of(*valid_lines, '{"name":"cu'))
    assert (inferred_df.dtypes, inferred_df.count()) == (
        [("age", "bigint"), ("name", "string")],
        3,
    )
    people = feeds.read_people(
        spark,
        file_of(*valid_lines, '{"age":"old"}', '{"kin":{"age":3}}', "[1]", "{", ""),
    )
    assert rows(feeds.count_people_by_age(people)) == [
        (None, None, 3, 0),
        (19, 20, 1, 0),
        (30, 31, 1, 1),
    ]


def test_reads_multiline_json_array(spark, file_of):
    path = file_of("[", '{"id": 1,', ' "tags": ["a"]},', '{"id": 2}', "]")
    assert rows(read_json_documents(spark, path)) == [(1, ["a"]), (2, None)]


def test_keeps_food_records_with_mixed_types_and_missing_fields(
    spark, file_of, tmp_path
):
    file_of(
        '[{"id": 1, "group": "g", "portions": [{}, {}], "rare": 1.5},',
        '{"id": 1, "portions": "no", "rare": ""}]',
    )
    file_of("[]", name="empty.json")
    entries = foods.build_catalog_entries(read_json_documents(spark, str(tmp_path)))
    assert rows(entries) == [
        (1, None, None, None, 0, 0, None),
        (1, None, "g", None, 2, 0, 1),
    ]
