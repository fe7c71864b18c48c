"""Test the jobs end to end through the CLI. The malformed records are synthetic."""

import ast
import json

import pytest

from curbline.cli import main
from curbline.sources.sinks import ACCEPTED_PARTITION, QUARANTINE_PARTITION
from curbline.streaming.complaints import stream_complaint_concentration
from tests.odd_city import position, make_rectangle_ring
from tests.support import assert_rows_equal, write_files, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")

DOCK = position(1, 1)
HILL = position(5, 1)
WATER = position(20, 20)
COMPLAINT_FILES = {
    "a.csv": "header\n"
    + "".join(f"2019-03-05,Card,,,,,,{company}\n" for company in "AaABCDEF")
    + '3/7/2020,Card,,,,"two\nlines, ""quoted""",,,extra\n',
    "b.csv": "header\n"
    + "".join(f'3/5/19,"Loans, Misc",,,,,,{company}\n' for company in "ABCDEFGH")
    + 'unknown,Card,,,,,,A\n2019-03-05,Card,short\n"March 5, 2011",Card,,,,,,A\n',
}
EXPECTED_COMPLAINT_REPORT = [
    "card,2019,8,6,38",
    "card,2020,1,1,100",
    '"loans, misc",2019,8,8,12',
]


@pytest.fixture
def zones(tmp_path):
    features = [
        {
            "type": "Feature",
            "properties": {"borough": borough, "neighborhood": name},
            "geometry": {"type": "Polygon", "coordinates": [ring]},
        }
        for borough, name, ring in [
            ("South", "Dock", make_rectangle_ring(0, 0, 4, 4)),
            ("North", "Hill, Upper", make_rectangle_ring(4, 0, 8, 4)),
        ]
    ]
    geojson = json.dumps({"type": "FeatureCollection", "features": features})
    return write_files(tmp_path / "zones", {"z.geojson": geojson})


def test_segment_report(tmp_path):
    violation_files = {
        "a.csv": "Issue Date,Violation County,House Number,Street Name\n1/5/2019,NY,1,main st\n1/5/2019,NY,,main st\n",
        "b.csv": 'Street Name,Plate,House Number,Violation County,Issue Date\n"THE ""MALL""",X,2A,K,1/5/2015\n',
    }
    centerlines_csv = """the_geom,PHYSICALID,L_LOW_HN,L_HIGH_HN,R_LOW_HN,R_HIGH_HN,ST_LABEL,FULL_STREE,BOROCODE
"LINESTRING (1 2, 3 4)",10,1,9,2,8,MAIN ST,MAIN STREET,1
,9,1,9,2,8,MALL,"THE ""MALL""\",3
,,1,9,2,8,MAIN ST,MAIN ST,1
"""
    command = [
        "segments",
        write_files(tmp_path / "v", violation_files),
        write_files(tmp_path / "c", {"c.csv": centerlines_csv}),
    ]
    main([*command, str(tmp_path / "out")])
    assert read_output_lines(tmp_path / "out") == [
        "9,1,0,0,0,0,-0.2",
        "10,0,0,0,0,1,0.2",
    ]
    main([*command, str(tmp_path / "legacy"), "--legacy"])
    assert read_output_lines(tmp_path / "legacy") == ["10,0,0,0,0,1,0.2"]
    aliases_dir = write_files(
        tmp_path / "aliases", {"a.csv": "borocode,spelling\n3,K\n3,k\n"}
    )
    main([*command, str(tmp_path / "aliased"), "--aliases", aliases_dir])
    assert read_output_lines(tmp_path / "aliased") == ["9,1,0,0,0,0,-0.2"]


def test_destination_report(spark, tmp_path, zones, caplog):
    trips = [(DOCK, HILL), (DOCK, HILL), (DOCK, DOCK), (HILL, DOCK), (DOCK, WATER)]
    trips += [(("n/a", 1), DOCK), (DOCK, (1, 400))]
    lines = "".join(
        "v,t,t,1,1,{},{},1,N,{},{},9\n".format(*pickup, *dropoff)
        for pickup, dropoff in trips
    )
    trips_dir = write_files(
        tmp_path / "trips", {"a.csv": f"header\n{lines}cut,short\n"}
    )
    main(
        [
            "destinations",
            trips_dir,
            zones,
            str(tmp_path / "out"),
            "--rejects",
            str(tmp_path / "rejects"),
        ]
    )
    assert read_output_lines(tmp_path / "out") == [
        "North,Dock,1,,,,",
        'South,"Hill, Upper",2,Dock,1,,',
    ]
    assert "Skipped 2 rows: unreadable pickup position" in caplog.text
    rejected_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert_rows_equal(
        rejected_df.select("raw.pickup_lon"), [("n/a",), (str(DOCK[0]),), (None,)]
    )
    main(
        [
            "destinations",
            trips_dir,
            zones,
            str(tmp_path / "partial"),
            "--skip-zones",
            "1",
        ]
    )
    assert read_output_lines(tmp_path / "partial") == ["South,Dock,1,,,,"]


def test_pickup_report(tmp_path, zones, capsys, caplog):
    trips = [
        ("10:00:00", DOCK),
        ("10:59:59", DOCK),
        ("10:30:00", HILL),
        ("11:00:00", HILL),
        ("10:30:00", WATER),
    ]
    lines = "".join(f"2015-03-02 {time},t,{lat},{lon}\n" for time, (lon, lat) in trips)
    trips_dir = write_files(
        tmp_path / "trips",
        {"a.csv": f"header\n{lines}junk\n2015-03-02 10:00:00,t,?,1\n"},
    )
    main(["pickups", trips_dir, zones])
    assert capsys.readouterr().out == "0,2\n1,1\n"
    assert "Skipped 1 rows: unreadable time" in caplog.text
    assert "Skipped 1 rows: unreadable position" in caplog.text
    main(["pickups", trips_dir, zones, "--legacy"])
    assert capsys.readouterr().out == "1,1\n"


def test_pickup_report_with_very_large_zone(tmp_path, capsys):
    feature = {
        "type": "Feature",
        "geometry": {
            "type": "Polygon",
            "coordinates": [make_rectangle_ring(-2000, -2000, 2000, 2000)],
        },
    }
    geojson = json.dumps({"type": "FeatureCollection", "features": [feature]})
    trips_dir = write_files(
        tmp_path / "trips", {"a.csv": "header\n2015-03-02 10:00:00,t,45,-80\n"}
    )
    main(
        ["pickups", trips_dir, write_files(tmp_path / "zones", {"z.geojson": geojson})]
    )
    assert capsys.readouterr().out == "0,1\n"


def test_complaint_report_with_free_form_dates(tmp_path):
    main(
        [
            "complaints",
            write_files(tmp_path / "in", COMPLAINT_FILES),
            str(tmp_path / "out"),
            "--free-form-dates",
        ]
    )
    assert read_output_lines(tmp_path / "out") == [
        "card,2011,1,1,100",
        *EXPECTED_COMPLAINT_REPORT,
    ]


@pytest.mark.parametrize(
    "name", ["top_destinations_by_borough", "zone_pickups_in_hour"]
)
def test_table_reports_log_rejected_row_counts(spark, odd, tmp_path, caplog, name):
    main(
        [
            "report",
            name,
            odd,
            str(tmp_path / "out"),
            "--rejects",
            str(tmp_path / "rejects"),
        ]
    )
    reject_counts = (
        spark.read.parquet(str(tmp_path / "rejects"))
        .groupBy("reason")
        .count()
        .collect()
    )
    assert reject_counts and all(
        f"Skipped {count} rows: {reason}" in caplog.text
        for reason, count in reject_counts
    )


def test_word_report(tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.txt": "The cat  the\n\ncat,\tcat\xa0the\n", "b.txt": "it's \\ é"},
    )
    main(["words", input_dir, str(tmp_path / "out")])
    lines = read_output_lines(tmp_path / "out")
    assert "('cat', 2)" in lines
    assert dict(map(ast.literal_eval, lines)) == {
        "The": 1,
        "cat": 2,
        "cat,": 1,
        "the": 2,
        "it's": 1,
        "\\": 1,
        "é": 1,
    }


@pytest.mark.parametrize(
    "command",
    [
        "segments a b",
        "destinations a b",
        "complaints a",
        "words a",
        "report word_count a",
    ],
)
def test_job_fails_before_reading_input_if_output_dir_exists(tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="1"):
        main([*command.split(), str(tmp_path)])
    assert "exists already" in capsys.readouterr().err


def test_landing_is_idempotent_and_ingest_quarantines_malformed_records(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", COMPLAINT_FILES)
    data_dir = str(tmp_path / "data")
    for _ in range(2):
        main(["land", input_dir, data_dir, "--feed", "complaints"])
    main(["report", "complaint_files_ingest", data_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out" / ACCEPTED_PARTITION)).count() == 17
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / QUARANTINE_PARTITION)).select(
            "line_no", "status", "record"
        ),
        [
            (9, "bad_date", "unknown,Card,,,,,,A"),
            (10, "short", "2019-03-05,Card,short"),
            (11, "bad_date", '"March 5, 2011",Card,,,,,,A'),
        ],
    )


def test_named_report_accepts_cli_options(spark, odd, tmp_path):
    main(["report", "top_words_by_language", odd, str(tmp_path / "out"), "--k", "1"])
    top_words_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        top_words_df.select("lang", "word"),
        [("en", "the"), ("EN", "the"), (None, "the")],
    )
