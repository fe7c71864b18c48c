"""Test the file readers and writers. The malformed records are synthetic."""

import csv
import gzip
import io
import json
import random

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from curbline.operators.records import assemble_multiline_records
from curbline.sources.files import read_csv, read_csv_positional, read_numbered_lines
from curbline.sources.geojson import read_zones
from curbline.sources.sinks import (
    ACCEPTED_PARTITION,
    QUARANTINE_PARTITION,
    write_csv,
    write_with_quarantine,
)
from curbline.sources.tables import read_table
from tests.support import (
    append_rows,
    assert_rows_equal,
    create_df,
    write_files,
    read_output_lines,
)


@pytest.fixture(scope="module")
def splitting_spark(spark):
    """Create a session that divides even tiny files into many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


@pytest.mark.parametrize("lines, spread", [(10, False), (50_000, True)])
def test_read_table_repartitions_only_large_tables_with_few_row_groups(
    spark, tmp_path, lines, spread
):
    rng = random.Random(2)
    data_dir = tmp_path / "100% odd name"
    append_rows(
        data_dir,
        "book_lines",
        [{"line_text": rng.randbytes(20).hex()} for _ in range(lines)],
    )
    df = read_table(spark, str(data_dir), "book_lines", spread=True)
    num_partitions = df.selectExpr("spark_partition_id()").distinct().count()
    assert (num_partitions > 1) == (
        spread and spark.sparkContext.defaultParallelism >= 3
    )
    assert df.count() == lines


def test_read_csv_resolves_columns_from_each_file_header(splitting_spark, tmp_path):
    files = {
        "a b+[1]%20.csv": 'Id,Street Name,Other\n1,"A ""B"", C",x\nbad,back\\slash\n'
        + "3,D,x,extra\n" * 20,
        "b.csv": '\ufeff"STREET NAME",id\r\n\r\n E ,4\r\n',
        "c.csv": "id,street name\n",
        "d.csv": "",
    }
    df = read_csv(
        splitting_spark, write_files(tmp_path, files), "id int, `Street Name` string"
    )
    assert_rows_equal(
        df, [(1, 'A "B", C'), (None, "back\\slash"), *[(3, "D")] * 20, (4, " E ")]
    )


def test_read_csv_raises_on_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="no column 'street'"):
        read_csv(
            spark, write_files(tmp_path, {"a.csv": "id\n1\n"}), "id int, street string"
        )


def test_read_csv_infers_schema(spark, tmp_path):
    df = read_csv(spark, write_files(tmp_path, {"a.csv": "id,fine,street\n1,2.5,A\n"}))
    assert df.dtypes == [("id", "int"), ("fine", "double"), ("street", "string")]


@pytest.mark.parametrize("options", [{}, {"multiline": True}])
def test_positional_csv_distinguishes_empty_from_missing_fields(
    spark, tmp_path, options
):
    files = {
        "a.csv": 'h\n1,x,a\n2,"x,y",\n3,x\n\n,x,,extra\n',
        "b.csv": 'h,h,h,h\n5,x,"""q""",extra\n6,"x,y"',
    }
    df = read_csv_positional(
        spark, write_files(tmp_path, files), {2: "last", 0: "first"}, **options
    )
    assert_rows_equal(
        df, [("a", "1"), ("", "2"), (None, "3"), ("", ""), ('"q"', "5"), (None, "6")]
    )
    assert df.filter("last IS NULL").count() == 2


def test_multiline_csv_preserves_records_across_splits(splitting_spark, tmp_path):
    records = [(str(n), 'a "line",\n' * (n % 23)) for n in range(50)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "story"), *records])
    input_dir = write_files(tmp_path, {"a.csv": buffer.getvalue()})
    df = read_csv_positional(
        splitting_spark, input_dir, {0: "id", 1: "story"}, multiline=True
    )
    assert_rows_equal(df, records)


def test_malformed_quotes_and_mixed_line_endings_match_csv_module_across_splits(
    spark, splitting_spark, tmp_path
):
    rng = random.Random(3)
    tokens = ["a", ",", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r", " "]
    files = {
        f"{n}.csv": "h\n" + "".join(rng.choices(tokens, k=300)) + "z" for n in range(4)
    }
    files["pipes.csv"] = (
        '\n\r\nid,part\r\n1,a 5" pipe\r\n2,"two\r\nlines\rhere"\r\n'
        + "3,plain\r\n" * 50
    )
    records = [
        record
        for text in files.values()
        for record in [*filter(None, csv.reader(io.StringIO(text, "")))][1:]
    ]
    for session in (spark, splitting_spark):
        df = read_csv_positional(
            session,
            write_files(tmp_path, files),
            dict(enumerate("abc")),
            multiline=True,
        )
        assert_rows_equal(df, [(*record, None, None)[:3] for record in records])


@pytest.mark.parametrize("block_lines", [1, 4, 1000])
def test_malformed_quotes_do_not_merge_records_at_any_block_size(spark, block_lines):
    rng = random.Random(4)
    lines = [
        "header",
        *("".join(rng.choices('a,"', k=rng.randrange(6))) for _ in range(400)),
    ]
    reader = csv.reader(f"{line}\n" for line in lines)
    record_ends = [reader.line_num for _ in reader]
    expected = [
        ("a.csv", start, "\n".join(lines[start:end]))
        for start, end in zip(record_ends, record_ends[1:])
        if lines[start]
    ]
    df = create_df(
        spark,
        "file_name string, line_no long, line_text string",
        [("a.csv", *x) for x in enumerate(lines)],
    )
    assert_rows_equal(assemble_multiline_records(df, block_lines), expected)


def test_header_lookup_triggers_no_spark_job_and_supports_compressed_files(
    spark, tmp_path
):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"\nstreet,id\nA,1\n"))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=0)
    df = read_csv(
        spark,
        write_files(tmp_path, {"b.csv": "id,street\n2,B\n"}),
        "id int, street string",
    )
    assert max(get_job_ids(), default=0) == last_job_id
    assert_rows_equal(df, [(1, "A"), (2, "B")])


def test_lines_are_numbered_across_splits(splitting_spark, tmp_path):
    files = {
        "a.csv": [f"line {n}" * (n % 4) for n in range(60)],
        "b.csv": ["only"],
        "c.csv": ["x" * 300, "y"],
    }
    input_dir = write_files(
        tmp_path, {name: "\n".join(lines) for name, lines in files.items()}
    )
    expected = [
        (f"file:{input_dir}/{name}", *line)
        for name, lines in files.items()
        for line in enumerate(lines)
    ]
    assert_rows_equal(read_numbered_lines(splitting_spark, input_dir), expected)


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_multiline_records_are_reassembled_across_block_boundaries(spark, block_lines):
    rng = random.Random(5)
    rows, expected = [], []
    for name in ("a.csv", "b.csv"):
        lines = ["header"]
        for _ in range(40):
            buffer = io.StringIO()
            csv.writer(buffer).writerow(
                "".join(rng.choices('a,"\n\n', k=rng.randrange(9))) for _ in range(3)
            )
            expected.append((name, len(lines), buffer.getvalue().removesuffix("\r\n")))
            lines += expected[-1][2].split("\n") + [""] * rng.randrange(2)
        rows += [(name, *line) for line in enumerate(lines)]
    rng.shuffle(rows)
    df = create_df(spark, "file_name string, line_no long, line_text string", rows)
    assert_rows_equal(assemble_multiline_records(df, block_lines), expected)


def test_read_zones_from_single_and_multiple_files(spark, tmp_path):
    ring = [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    features = [
        {
            "type": "Feature",
            "properties": ["broken"],
            "geometry": {"type": "Polygon", "coordinates": "broken"},
        },
        {
            "type": "Feature",
            "properties": {"code": 7, "name": "Dock"},
            "geometry": {"type": "Polygon", "coordinates": [ring]},
        },
    ]

    def to_geojson(zone_features):
        return "\ufeff" + json.dumps(
            {"type": "FeatureCollection", "features": zone_features}, indent=1
        )

    single_file_dir = write_files(
        tmp_path / "single", {"a.geojson": to_geojson(features)}
    )
    assert_rows_equal(
        read_zones(spark, single_file_dir, ["name"]),
        [(0, None, None), (1, "Dock", [[ring]])],
    )
    multi_file_dir = write_files(
        tmp_path / "several",
        {"a.geojson": to_geojson(features[1:]), "b.geojson": to_geojson([])},
    )
    assert_rows_equal(
        read_zones(spark, multi_file_dir, ["name"], id_property="code"),
        [(7, "Dock", [[ring]])],
    )
    with pytest.raises(ValueError, match="id_property"):
        read_zones(spark, multi_file_dir)


def test_read_zones_parses_in_parallel_and_rejects_projected_crs(spark, tmp_path):
    def read_zones_with_crs(crs_name):
        crs = {"type": "name", "properties": {"name": crs_name}}
        geojson = json.dumps(
            {
                "type": "FeatureCollection",
                "crs": crs,
                "features": [{"type": "Feature"}] * 50,
            }
        )
        return read_zones(
            spark, write_files(tmp_path / crs_name[-4:], {"a.geojson": geojson})
        )

    partition_ids = (
        read_zones_with_crs("urn:ogc:def:crs:OGC:1.3:CRS84")
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 50 and len(set(partition_ids)) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    with pytest.raises(
        SparkRuntimeException, match="longitude and latitude, not EPSG:2263"
    ):
        read_zones_with_crs("EPSG:2263").collect()


def test_write_csv_uses_minimal_quoting_and_does_not_overwrite(spark, tmp_path):
    df = create_df(
        spark,
        "a string, b string, c string, d string, e string",
        [("x, y", 'q"', " pad ", "", None)],
    )
    write_csv(df, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ['"x, y","q""", pad ,,']
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(df, str(tmp_path / "out"))


def test_only_quarantined_rows_retain_raw_values(spark, tmp_path):
    df = create_df(spark, "n int, raw string", [(1, "1"), (-1, "-1"), (None, "junk")])
    assert_rows_equal(
        write_with_quarantine(df, "n > 0", str(tmp_path / "out"), ["raw"]),
        [(1,), (-1,), (None,)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / ACCEPTED_PARTITION)), [(1, None)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / QUARANTINE_PARTITION)),
        [(-1, "-1"), (None, "junk")],
    )
