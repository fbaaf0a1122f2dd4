"""Tests for reading and writing CSV files, landed files, output folders and commits."""

import itertools
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from liftgauge.campaigns.jobs import CAMPAIGN_ROWS_SCHEMA
from liftgauge.errors import InputError
from liftgauge.runtime import STEP_ERRORS, configured, get_checkpoint_dir
from liftgauge.sources import csv_files, csv_scan, landed_files
from liftgauge.sources.commits import CommitFolder, KeyedTable
from liftgauge.sources.csv_files import read_text_csv
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table, create_small_df
from tests import by_hand
from tests.awkward import BOM, HEADER
from tests.helpers import (
    assert_same_rows,
    data_dir,
    failing,
    list_file_mtimes,
    get_physical_plan,
    rows,
    write_file,
)


@pytest.fixture(params=["as a small file", "as a large file"])
def either_size(request, spark):
    """Run a test with the default split size, then again with tiny CSV input splits."""
    if request.param == "as a small file":
        yield
        return
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


def test_csv_round_trip_preserves_values(spark, tmp_path):
    combinations = (itertools.product('a ,"\r\n\\#', repeat=size) for size in range(4))
    cells = [None, "NA", "null", *map("".join, itertools.chain(*combinations))]
    records = [(cell, 7, cell) for cell in cells] + [(None, None, None)]
    df = create_small_df(spark, records, "first string, number bigint, last string")
    assert_same_rows(
        rows(OutputFolder(spark, str(tmp_path)).export_csv("cells", df)), records
    )


def test_read_text_csv_preserves_embedded_line_breaks(spark, tmp_path, either_size):
    cells = ["".join(chars) for chars in itertools.product('a,"\r\n', repeat=3)]
    records = [(cell, cell[::-1]) for cell in [*cells, "long\n\n" * 400]]
    output = OutputFolder(spark, str(tmp_path))
    output.write_csv(
        "cells", create_small_df(spark, records, "`two\nlines` string, last string")
    )
    assert_same_rows(rows(read_text_csv(spark, output.csv_path("cells"))), records)


def test_write_csv_emits_header_doubled_quotes_and_empty_nulls(spark, tmp_path):
    df = create_small_df(spark, [('a"b', None, "007")], "x string, y string, z string")
    OutputFolder(spark, str(tmp_path)).write_csv("out", df)
    (part_file,) = (tmp_path / "out.csv").glob("part-*")
    assert part_file.read_bytes() == b'x,y,z\n"a""b",,007\n'


def test_read_text_csv_skips_bom_and_pads_short_records(spark, tmp_path, either_size):
    path = write_file(
        tmp_path / "in.csv", f'{BOM}id,a.b,ID\r\n007,NA, NA\r\n\r\n"x,y"\r\n'
    )
    df = read_text_csv(spark, path)
    assert df.columns == ["id", "a.b", "ID"]
    assert rows(df) == [("007", None, " NA"), ("x,y", None, None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("cell", ["x", "x\ny", "x\r\ny"])
def test_parses_quoted_header_after_bom(spark, tmp_path, line_end, cell):
    path = write_file(
        tmp_path / "in.csv", line_end.join([f'{BOM}"a","b"', f'"{cell}",1', "#,2"])
    )
    assert_same_rows(
        rows(read_text_csv(spark, path).select("a", "b")), [(cell, "1"), ("#", "2")]
    )


# These inputs are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        "",
        "\n\n",
        "a,a\n1,2\n",
        "a,b\n1,2,\n",
        'a,b\n"1,2',
        'a,b\n"1"x,2\n',
        'a,b\n1,"2\n3,4\n',
        'a,b\n1,5" disk\n2,x\n3,7" disk\n',
    ],
)
def test_rejects_malformed_csv(spark, tmp_path, either_size, content):
    with pytest.raises(STEP_ERRORS):
        read_text_csv(spark, write_file(tmp_path / "in.csv", content)).count()


def test_handles_whitespace_bare_cr_and_mixed_line_endings(
    spark, tmp_path, either_size
):
    write_file(tmp_path / "1.csv", 'a,b\n1,"x\ny"\n2,y\r\n   \n3,x\ry\n')
    write_file(tmp_path / "2.csv", 'a,b\r\n4,"x\r\ny"\r\n')
    df = read_text_csv(spark, str(tmp_path))
    expected = [
        ("1", "x\ny"),
        ("2", "y"),
        ("   ", None),
        ("3", "x\ry"),
        ("4", "x\r\ny"),
    ]
    assert_same_rows(rows(df), expected)
    assert df.count() == 5


def test_large_file_is_still_split_when_read_with_multiline_file(spark, tmp_path):
    write_file(
        tmp_path / "large.csv", "a,b\n" + "".join(f"{n},x\n" for n in range(40_000))
    )
    write_file(tmp_path / "small.csv", 'a,b\n1,"x\ny"\n')
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        df = read_text_csv(spark, str(tmp_path))
        partition_sizes = [
            count for _, count in rows(df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 40_001 and max(partition_sizes) < 10_000


def test_read_copies_no_data_and_keeps_splits_after_config_change(spark, tmp_path):
    records = [(str(number), "x\n" * (number % 3) + "y") for number in range(900)]
    path = write_file(
        tmp_path / "in.csv", "a,b\n" + "".join(f'{a},"{b}"\n' for a, b in records)
    )
    checkpoint_mtimes = list_file_mtimes(Path(get_checkpoint_dir(spark)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_text_csv(spark, path)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1100"}):
        assert_same_rows(rows(df), records)
    assert df.sparkSession is spark and not re.search(
        "Arrow|Python", get_physical_plan(df)
    )
    assert list_file_mtimes(Path(get_checkpoint_dir(spark))) == checkpoint_mtimes


def test_file_modified_after_scan_fails_job(spark, tmp_path):
    df = read_text_csv(spark, write_file(tmp_path / "in.csv", "a\n12345\n"))
    write_file(tmp_path / "in.csv", "a\n1\n2\n3\n")
    with pytest.raises(STEP_ERRORS, match="changed while it was read"):
        df.collect()


def test_delivery_replaced_after_scan_does_not_affect_other_files(
    spark, tmp_path, monkeypatch
):
    for name in "ab":
        write_file(tmp_path / f"{name}.csv", "n\n12345\n")
    replacements = ['n\n"1\n2\n3\n4\n']

    def scan_then_replace(session, paths):
        scan = csv_scan.scan_csv(session, paths)
        while replacements:
            write_file(tmp_path / "a.csv", replacements.pop())
        return scan

    monkeypatch.setattr(landed_files, "scan_csv", scan_then_replace)
    records_df = landed_files.read_deliveries(
        landed_files.list_deliveries(spark, str(tmp_path))
    )
    assert rows(records_df.orderBy("file_id").select("problem", "cells")) == [
        ("changed while it was read", None),
        (None, ["12345"]),
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path, either_size):
    write_file(tmp_path / "1.csv", "a,b\n1,2\n")
    write_file(tmp_path / "2.csv", "b,a\n2,1\n")
    with pytest.raises(STEP_ERRORS):
        read_text_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("cell", ["x", '"x\ny"'])
def test_positions_follow_file_order_across_files_and_splits(
    spark, tmp_path, either_size, cell
):
    for name, numbers in (("1.csv", range(50)), ("2.csv", range(50, 900))):
        write_file(
            tmp_path / name,
            "n,m\n" + "".join(f"{number},{cell}\n" for number in numbers),
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_text_csv(spark, str(tmp_path), with_position=True)
        sorted_rows = df.orderBy(csv_files.POSITION).collect()
    assert [int(row.n) for row in sorted_rows] == list(range(900))


@pytest.fixture(params=["awkward", "sample"])
def files(request, spark, awkward_dir):
    folder = awkward_dir if request.param == "awkward" else data_dir()
    return read_table(spark, folder, "campaign_files")


def test_landed_files_are_fully_cast_or_fully_rejected(files):
    expected = {
        row.file_id: by_hand.parse_ad_lines(row.content) for row in files.collect()
    }
    records_df = landed_files.read_contents(files)
    assert_same_rows(
        rows(landed_files.cast_records(records_df, CAMPAIGN_ROWS_SCHEMA)),
        [
            (file_id, *line)
            for file_id, lines in expected.items()
            for line in lines or ()
        ],
    )
    reasons = dict(rows(landed_files.rejected_files(records_df, by_hand.AD_COLUMNS)))
    assert set(reasons) == {
        file_id for file_id, lines in expected.items() if lines is None
    }
    assert all(reasons.values())


def generate_short_files(max_tokens):
    """Generate file contents for all bodies of up to max_tokens, most intentionally malformed."""
    tokens = [" ", ",", '"', "\n", "\r\n", "\r"]
    combinations = (
        itertools.product(tokens, repeat=size) for size in range(max_tokens + 1)
    )
    bodies = ["".join(body) for body in itertools.chain(*combinations)]
    return [prefix + body for prefix in ("", BOM, "x,y\n") for body in bodies]


def find_misparsed_files(records_df, contents):
    parsed = {}
    for row in sorted(records_df.collect(), key=lambda row: row.record_no or 0):
        parsed.setdefault(row.file_id, None if row.problem else (row.header, []))
        if row.record_no:
            parsed[row.file_id][1].append(row.cells)
            assert row.record_no == len(parsed[row.file_id][1])
    return [
        text
        for file_id, text in contents.items()
        if parsed[file_id] != by_hand.parse_csv(text)
    ]


def test_read_contents_matches_reference_parser_on_all_short_files(spark):
    contents = dict(enumerate(generate_short_files(5)))
    landed_df = create_small_df(
        spark, contents.items(), "file_id bigint, content string"
    )
    assert find_misparsed_files(landed_files.read_contents(landed_df), contents) == []


@pytest.mark.parametrize(("split_bytes", "step"), [("128m", 5), ("2", 7)])
def test_read_deliveries_matches_reference_parser_regardless_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, step
):
    texts = [
        *generate_short_files(4)[::step],
        '\n\n\n\n"a\n",b\r\n"\n\n""\r\n","\n,"\n\n1\n"\n\n\n\n\n\n"',
    ]
    for index, text in enumerate(texts):
        write_file(tmp_path / f"{index}.csv", text)
    deliveries_df = landed_files.list_deliveries(spark, str(tmp_path))
    contents = {
        row.file_id: texts[int(row.file_name[:-4])] for row in deliveries_df.collect()
    }
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 8,
    }

    def scan_with_split_size(session, paths):
        with configured(session, conf):
            return csv_scan.scan_csv(session, paths)

    monkeypatch.setattr(landed_files, "scan_csv", scan_with_split_size)
    assert (
        find_misparsed_files(landed_files.read_deliveries(deliveries_df), contents)
        == []
    )


def test_missing_column_check_uses_only_header(spark):
    cases = {
        f'{BOM}\r\n{HEADER},date,extra\r\n"never closed': None,
        '"' + HEADER.replace(",", '","') + '"': None,
        HEADER.replace("spend", "Spend").replace("date", "date "): "date,spend",
        f'{HEADER},"open': HEADER,
        "": HEADER,
    }
    landed_df = create_small_df(
        spark, enumerate(cases), "file_id bigint, content string"
    )
    assert rows(landed_files.check_headers(landed_df, by_hand.AD_COLUMNS)) == [
        (file_id, missing is None, missing)
        for file_id, missing in enumerate(cases.values())
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="sends is absent"):
        read_table(spark, str(tmp_path), "sends")


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    unrelated_path = write_file(tmp_path / "note.txt", "mine")
    output = OutputFolder(spark, str(tmp_path))
    output.write_table("numbers", spark.range(5))
    assert rows(output.write_table("numbers", spark.range(1))) == [(0,)]
    assert Path(unrelated_path).exists()


def test_write_table_rejects_overwriting_input(spark, tmp_path):
    input_path = write_file(tmp_path / "numbers.parquet" / "in.csv", "a\n1\n")
    with pytest.raises(InputError, match="holds an input"):
        OutputFolder(spark, f"file:{tmp_path}/", [input_path]).write_table(
            "numbers", spark.range(1)
        )
    assert Path(input_path).exists()


def test_incomplete_commit_is_ignored_then_overwritten(spark, tmp_path):
    commits = CommitFolder(spark, str(tmp_path))
    commits.append(spark.range(1))
    writer_without_marker = spark.range(50, 60).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(commits.location(1))
    assert rows(commits.read()) == [(0, 0)]
    commits.append(spark.range(7, 8))
    assert_same_rows(rows(spark.read.parquet(str(tmp_path))), [(0, 0), (7, 1)])


def test_keyed_table_keeps_latest_row_across_upserts_and_compaction(spark, tmp_path):
    path = str(tmp_path)
    schema = "id int, at int, note string"
    initial_df = create_small_df(
        spark, [(1, None, "start"), (9, None, "untouched")], schema
    )
    keyed_table = KeyedTable(
        spark,
        path,
        initial_df.schema,
        ["id"],
        newest_by=["at"],
        initial=initial_df,
        fold_every=3,
    )
    batches = [
        [(1, 5, "a"), (1, 4, "older in the same batch")],
        [(1, 3, "late"), (2, 1, "new")],
        [(2, 2, None)],
        [(3, 1, "folded")],
        [(2, 1, "late after the fold"), (1, 6, "b")],
    ]
    expected = {1: (1, None, "start"), 9: (9, None, "untouched")}
    for version, batch in enumerate(batches):
        with pytest.raises(STEP_ERRORS):
            keyed_table.upsert(version, failing(create_small_df(spark, batch, schema)))
        assert_same_rows(rows(keyed_table.read()), expected.values())
        keyed_table.upsert(version, create_small_df(spark, batch, schema))
        for row in batch:
            expected[row[0]] = max(
                expected.get(row[0], row), row, key=lambda r: r[1] or 0
            )
    assert_same_rows(rows(keyed_table.read()), expected.values())
    assert len(keyed_table.superseded()) == 4
    with pytest.raises(ValueError, match="not newer"):
        keyed_table.upsert(2, initial_df)
