"""Tests for schema and date format inference on synthetic files, some deliberately malformed."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and

from liftgauge.campaigns import jobs as campaigns
from liftgauge.channel import jobs as channel
from liftgauge.errors import InputError
from liftgauge.functions.cell_types import compatible_type_mask, narrowest_type
from liftgauge.functions.dates import DATE_FORMATS, formatted_date
from liftgauge.runtime import configured
from liftgauge.sources import inferred_dates, inferred_types
from liftgauge.sources.csv_files import INFER, read_typed_csv
from liftgauge.sources.landed_files import read_contents
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import read_table, create_small_df
from tests import by_hand
from tests.awkward import AMOUNTS, HEADER, NOT_NUMBERS
from tests.helpers import assert_same_rows, data_dir, rows, store, write_file

VIDEO_HEADER = "video_title,publish_date,impressions,ctr_percent,views,avg_percent_viewed,subscribers_gained"


def create_landed_records(spark, *contents):
    return read_contents(
        create_small_df(spark, enumerate(contents), "file_id bigint, content string")
    )


def test_infers_narrowest_common_type_for_every_value_pair(spark):
    cells = [
        *AMOUNTS,
        *NOT_NUMBERS,
        None,
        " ",
        "+5",
        "\t007\n",
        "TRUE",
        "false",
        " true",
    ]
    cells += ["t", "+inf", "٣", "2025-01-01"]
    cells += [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "1"]
    pairs = [(left, right) for left in cells for right in cells]
    pair_rows = [(pair_id, cell) for pair_id, pair in enumerate(pairs) for cell in pair]
    by_pair = create_small_df(spark, pair_rows, "pair int, cell string").groupBy("pair")
    types_df = by_pair.agg(narrowest_type(bit_and(compatible_type_mask(F.col("cell")))))
    assert sorted(rows(types_df)) == list(
        enumerate(by_hand.profile_column(pair)[0] for pair in pairs)
    )


@pytest.mark.parametrize("split_bytes", ["128m", "3000"])
def test_last_row_widens_column_type_regardless_of_partition_size(
    spark, tmp_path, split_bytes
):
    body = (
        "".join(f"{n},{n},{n},True,NA\n" for n in range(2_000)) + "7,0.5,seven,false,\n"
    )
    path = write_file(tmp_path / "in.csv", f"n,N,word,flag,none\n{body}")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        typed_df = read_typed_csv(spark, path)
    assert dict(typed_df.dtypes) == {
        "n": "bigint",
        "N": "double",
        "word": "string",
        "flag": "boolean",
        "none": "string",
    }
    assert {(1, 1.0, "1", True, None), (7, 0.5, "seven", False, None)} < set(
        rows(typed_df)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward_dir", "empty_dir"])
def test_per_file_and_merged_types_match_reference(spark, request, tmp_path, tables):
    input_dir = data_dir() if tables == "sample" else request.getfixturevalue(tables)
    files_df = read_table(spark, input_dir, "campaign_files")
    expected = by_hand.infer_columns(dict(rows(files_df.select("file_id", "content"))))
    actual_df = inferred_types.load_records(read_contents(files_df), str(tmp_path))
    assert_same_rows(rows(actual_df), expected)


def test_directory_load_merges_schemas_without_column_name_collisions(spark, tmp_path):
    files = {"a": "n,N,n ,,_file_id\n1,x,true,2.5,mine\n"}
    files |= {"b": "n\n2\n", "c": "n\n2.5\n", "d": 'n\n"'}
    for name, content in files.items():
        write_file(tmp_path / "in" / f"{name}.csv", content)
    output_dir = f"{tmp_path}/out"
    inferred_types.load_csv(spark, f"{tmp_path}/in", output_dir)
    column_types_df = read_table(spark, output_dir, "column_types")
    stored_names = dict(rows(column_types_df.select("column_name", "stored_name")))
    records_df = read_table(spark, output_dir, "records").orderBy("_file_id")
    assert rows(
        records_df.select(
            [stored_names[col] for col in ("n", "N", "n ", "", "_file_id")]
        )
    ) == [
        (1.0, "x", True, 2.5, "mine"),
        (2.0, *[None] * 4),
        (2.5, *[None] * 4),
    ]
    (widening_file,) = (
        read_table(spark, output_dir, "file_types").filter("widens").collect()
    )
    assert "/c.csv" in widening_file.file_id
    assert (
        read_table(spark, output_dir, "rejected_files").first().reason
        == "broken quoting"
    )

    inferred_types.load_csv(
        spark, write_file(tmp_path / "one.txt", "m\n3\n"), output_dir
    )
    assert read_table(spark, output_dir, "records").dtypes[2:] == [("m", "bigint")]
    with pytest.raises(InputError, match="more than 1 different"):
        inferred_types.load_records(
            create_landed_records(spark, "a,b\n"), output_dir, max_columns=1
        )


def test_each_format_parses_only_matching_valid_dates(spark):
    cells = [
        "2025-1-5",
        "2025-01-05",
        "1/5/2025",
        "25/12/2025",
        "12/25/2025",
        "5.1.2025",
        "5x1x2025",
        "2025/1/5",
        "20250105",
        "2025015",
        "JAN 5, 2025",
        "Sept 5, 2025",
        "\xa005 dec 0001\n",
        "29 Feb 2025",
        "29.2.2024",
        "0000-01-01",
        "1582-10-10",
        "2025-01-05 10:00",
        "２025-01-05",
    ]
    date_cols = (formatted_date(F.col("cell"), pattern) for pattern in DATE_FORMATS)
    parsed_df = create_small_df(
        spark, [(cell,) for cell in cells], "cell string"
    ).select("cell", *date_cols)
    assert_same_rows(
        rows(parsed_df),
        [(cell, *by_hand.parse_date_candidates(cell)) for cell in cells],
    )


def test_files_are_loaded_or_rejected_by_per_file_date_inference(spark, tmp_path):
    file_cells = [
        ["3/4/2025", "25/4/2025", "n/a"],
        ["3/4/2025", "4/4/2025"],
        ["4/4/2025"],
        [],
        ["-", "#N/A"],
        ["Jan 5, 2025"] * 2 + ["2025-01-05"],
        ["soon"],
        ["13/1/2025", "1/13/2025"],
        ["5 jan 2025"],
    ]
    contents = [
        "day,n\n" + "".join(f'"{cell}",1\n' for cell in cells) for cells in file_cells
    ]
    records = create_landed_records(spark, *contents, "Day\n", '"')
    output = OutputFolder(spark, str(tmp_path))
    scores_df = inferred_dates.load_files(records, "t", "day", output).drop(
        "rival_formats"
    )
    expected = [
        (file_id, *by_hand.infer_date_format(cells))
        for file_id, cells in enumerate(file_cells)
    ]
    assert_same_rows(rows(scores_df), expected)

    loaded_df = read_table(spark, output.path, "t").orderBy("file_id", "record_no")
    assert rows(loaded_df.select("file_id", "day")) == [
        (0, date(2025, 4, 3)),
        (0, date(2025, 4, 25)),
        (0, None),
        (2, date(2025, 4, 4)),
        (4, None),
        (4, None),
        (8, date(2025, 1, 5)),
    ]
    rejected = {
        row[0]: row[1:] for row in rows(read_table(spark, output.path, "t_refused"))
    }
    assert rejected.keys() == {1, 5, 6, 7, 9, 10}
    assert rejected[1] == ("ambiguous dates", "M/d/yyyy", ["d/M/yyyy"], 0)
    assert rejected[5] == ("unreadable dates", "MMM d, yyyy", [], 1)
    assert rejected[9][0] == "missing columns: day"


def test_ambiguous_or_empty_table_overwrites_previous_load(spark, tmp_path):
    cases = [(["1/2/2025", "13/2/2025"], "loaded", 2), (["1/2/2025"], "ambiguous", 0)]
    cases += [([], "loaded", 0)]
    for run, (cells, status, count) in enumerate(cases):
        source_df = create_small_df(spark, [(cell,) for cell in cells], "day string")
        source_dir = store(tmp_path / str(run), {"t": source_df})
        (result,) = inferred_dates.load_stored(
            spark, source_dir, "t", "day", str(tmp_path)
        ).collect()
        loaded_df = read_table(spark, str(tmp_path), "t")
        assert (result.status, loaded_df.dtypes, loaded_df.count()) == (
            status,
            [("day", "date")],
            count,
        )


@pytest.mark.parametrize(
    "days", [("2/10/2025 09:30", "30/9/2025"), ('"Oct 2, 2025"', '"Sep 30, 2025"')]
)
def test_video_import_infers_date_format(spark, tmp_path, days):
    body = "".join(f"title,{day},1,2,3,4,5\n" for day in (*days, "soon"))
    csv_path = write_file(tmp_path / "export.csv", f"{VIDEO_HEADER}\n{body}")
    result = channel.import_videos(spark, csv_path, str(tmp_path), date_format=INFER)
    assert sorted(rows(result.videos.select("publish_date", "period"))) == [
        (date(2025, 9, 30), "Before"),
        (date(2025, 10, 2), "After"),
    ]
    assert result.rejected == 1


def test_campaign_report_infers_date_format_or_raises(spark, tmp_path):
    def get_trend_months(*days):
        body = "".join(f"{day},Email,VIP,1,1,1,1,1\n" for day in days)
        path = write_file(tmp_path / f"{len(days)}.csv", f"{HEADER}\n{body}")
        report_df = campaigns.run_report(
            spark, path, f"{tmp_path}/out", date_format=INFER
        )
        return sorted(
            row.month for row in report_df.filter("section = 'trend'").collect()
        )

    assert get_trend_months("1/2/2025", "13/3/2025") == ["2025-02", "2025-03"]
    with pytest.raises(InputError, match="could be M/d/yyyy or d/M/yyyy"):
        get_trend_months("1/2/2025")
    with pytest.raises(InputError, match="1 in date"):
        get_trend_months("13/2/2025", "14/2/2025", "2/15/2025")
