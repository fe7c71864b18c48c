"""Generate a small test dataset with many edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path

from curbline.functions.addresses import COUNTY_ALIASES
from tests.support import append_rows

STREETS = ["MAIN ST", "Main Street", "ÉCOLE LN", "école ln", "OAK 😀 ST", "A", "", None]
MISSPELLED_STREETS = [
    "MAIN  ST",
    "MAN ST",
    "MAIN SU",
    "MIAN ST",
    "ECOLE LN",
    "OAK 😁 ST",
    "OAK  ST",
    "B",
    "AA",
    " main st",
]
HOUSE_NUMBER_BOUNDS = [
    "0",
    "1",
    "2",
    "7",
    "12",
    "100",
    " 128 ",
    "1-29",
    "0130",
    "9000",
    "1048577",
    "2147483647",
    "12A",
    "",
    None,
]
HOUSE_NUMBERS = [
    *(
        "0",
        "1",
        "2",
        "7",
        "12",
        "99",
        "100",
        "127",
        "128",
        "129",
        "8999",
        "1048575",
        "1048576",
        "2147483647",
    ),
    *(
        "12A",
        "a12",
        "1a2",
        "1-29",
        "-7",
        " 12 ",
        "12 REAR",
        "N 12 B",
        "007",
        "0000000000012",
        "12-",
    ),
    *(
        "2147483648",
        "12.5",
        "1 2",
        "12 1/2",
        "+12",
        "\t12",
        "12\n",
        "١٢",
        "N",
        " ",
        "",
        None,
    ),
]
ISSUE_DATES = [
    *(
        f"01/05/{year}"
        for year in (2014, 2015, 2016, 2017, 2018, 2018, 2019, 2019, 2019, 2020)
    ),
    *(
        "2019",
        "19",
        "x2018",
        "1/1/0007",
        "1/1/ 201",
        "1/1/201 ",
        "1/1/+201",
        "1/1/20.5",
        "2019\n",
        "unknown",
        "",
        None,
    ),
]
DELIVERY_TIMES = [
    datetime(2016, 12, 31, 23, 59, 59, 500),
    datetime(2017, 1, 1),
    datetime(2019, 6, 1),
]
COMPLAINT_DATES = [
    *(
        "2017-03-05",
        "03/05/2017",
        "3/5/2018",
        "3/5/19",
        "12/31/99",
        "2016-02-29",
        "2019-03-10 2:30",
        "2015-01-01",
    ),
    *(
        "2017-03-05T07:08:09",
        "3/5/2019 23:59:59",
        "3/5/15 0:00",
        "2014-03-05 07:08:09",
        "1582-10-10",
    ),
    *(
        "2017-02-29",
        "2017-3-5",
        "13/5/2017",
        "003/5/2017",
        "3/5/017",
        "2017-03-05T7:08:09",
        "2017-03-05t07:08:09",
    ),
    *(
        "2017-03-05 24:00",
        "2017-03-05 7:60",
        "2017-03-05 23:59:60",
        "2017-03-05 ",
        " 2017-03-05",
        "2017-03-05\n",
    ),
    *("+2017-03-05", "0000-01-01", "March 5, 2017", "unknown", "", None),
]
TRIP_TIMES = [
    *(
        "2015-03-02 00:00:00",
        "2015-03-02 00:00:01",
        "2015-03-02 03:00:00",
        "2015-03-02 03:00:01",
    ),
    *(
        "2015-03-08 01:59:00",
        "2015-03-08 02:30:00",
        "2015-03-08 03:01:00",
        "2015-03-01 23:59:59",
    ),
    *(
        "2015-04-26 09:59:59",
        "2015-04-26 10:00:00",
        "2015-04-26 10:59:59",
        "2015-04-26 11:00:00",
    ),
    *("2015-04-27 00:00:00", "2039-12-12 10:15:50", "1901-01-01 10:00:00"),
]
BAD_TRIP_TIMES = [
    *(
        "2015-02-30 10:00:00",
        "2015-03-02 24:00:00",
        "2015-03-02 10:00:60",
        "2015-03-02 10:60:00",
        "2015-03-02",
    ),
    *(
        "2015-3-2 10:00:00",
        "2015-03-02T10:00:00",
        "2015-03-02 10:00:00.5",
        "2015-03-02 10:00:00 ",
        "2015-03-02 10:00",
    ),
    *(
        "2015-03-02 10:00:0 ",
        "2015-03-02 10:00:0Z",
        "2015-03-02 10:00:0.",
        "+015-03-02 10:00:00",
    ),
    *("0000-00-00 00:00:00", "0000-01-01 10:00:00", "unknown", "", None),
]
TEXTS = [
    "The cat  the",
    "cat,\tcat\xa0the",
    "zero\u200bwidth \ufeffmark\x1cunit\x85next\u2028line\u3000wide\u180emongolian",
    'café cafe\u0301 😀 \uffee it\'s back\\slash "quoted"',
    "  the the the the the the  ",
    " \t",
    "",
]


def make_rectangle_ring(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    """Build a closed rectangular ring. Bounds are offsets in hundredths of a degree from 74 W, 40.7 N."""
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return [list(position(*corner)) for corner in corners]


def position(x: float, y: float) -> tuple[float, float]:
    return round(-74 + x / 100, 7), round(40.7 + y / 100, 7)


ZONE_GEOMETRIES = [
    {
        "type": "Polygon",
        "coordinates": [
            make_rectangle_ring(0, 0, 4, 4),
            make_rectangle_ring(1, 1, 2, 2),
        ],
    },
    {"coordinates": [make_rectangle_ring(4, 0, 8, 4)[::-1]], "type": "Polygon"},
    {
        "type": "MultiPolygon",
        "coordinates": [
            [make_rectangle_ring(6, 2, 10, 6)],
            [make_rectangle_ring(-3, -1, -1, 2)],
            [make_rectangle_ring(-2, 1, -0.5, 5)],
        ],
    },
    {"type": "Polygon", "coordinates": [make_rectangle_ring(1.2, 1.2, 1.8, 1.8)]},
    {"type": "Point", "coordinates": [-74, 40.7]},
    {"type": "Polygon", "coordinates": []},
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "violations": _generate_violations(rng),
        "centerlines": _generate_centerlines(rng),
        "county_aliases": [
            {"spelling": name, "borocode": code}
            for name, code in COUNTY_ALIASES.items()
        ],
        "complaints": _generate_complaints(rng),
        "yellow_trips": _trips(rng),
        "green_trips": _trips(rng),
        "zones": _generate_zones(),
        "zone_files": _generate_zone_files(),
        "book_lines": [
            {"line_id": n, "book_id": n % 4, "line_text": rng.choice(TEXTS)}
            for n in range(40)
        ],
        "documents": [
            {
                "doc_id": n,
                "lang": rng.choice(["en", "EN", None]),
                "text": rng.choice([None, "\n".join(TEXTS), *TEXTS]),
            }
            for n in range(30)
        ],
        "csv_lines": _generate_csv_lines(),
    }


def write(data_dir: Path) -> str:
    """Write each table as two files under ``data_dir`` and return the directory path."""
    for name, rows in generate_tables().items():
        append_rows(data_dir, name, rows[::2])
        append_rows(data_dir, name, rows[1::2])
    return str(data_dir)


def _generate_violations(rng: random.Random) -> list[dict]:
    rows = [
        {
            "summons_number": rng.randrange(900),
            "plate_id": rng.choice(["AB1", "ab1", "ZZ9", "\uffee", "😀", "", None]),
            "issue_date": rng.choice(ISSUE_DATES),
            "violation_code": rng.choice([7, 14, 21, 38, None]),
            "county": rng.choice(
                ["NY", "NY", "Man", "mn", "K", "kings", "queens", " NY", "", None]
            ),
            "house_number": rng.choice(HOUSE_NUMBERS),
            "street_name": rng.choice(STREETS * 5 + MISSPELLED_STREETS),
            "loaded_at": rng.choice(DELIVERY_TIMES),
        }
        for _ in range(1500)
    ]
    return rows + rows[:100]


def _generate_centerlines(rng: random.Random) -> list[dict]:
    junctions = [
        position(rng.uniform(-3, 10), rng.uniform(-1, 6)) for _ in range(90)
    ] + make_rectangle_ring(0, 0, 4, 4)

    def generate_linestring() -> str | None:
        vertices = (
            f"{lon}{rng.choice(['', '0'])} {lat}"
            for lon, lat in rng.sample(junctions, rng.choice([2, 2, 4]))
        )
        return rng.choice(
            [f"LINESTRING ({', '.join(vertices)})"] * 12
            + ["LINESTRING EMPTY", "LINESTRING (a b)", None]
        )

    rows = [
        {
            "physicalid": rng.randrange(40),
            **{
                f"{side}_{bound}_hn": rng.choice(HOUSE_NUMBER_BOUNDS)
                for side in "lr"
                for bound in ("low", "high")
            },
            "st_label": rng.choice(STREETS),
            "full_stree": rng.choice(STREETS),
            "borocode": rng.choice([1, 1, 1, 3, 3, 0, None]),
            "the_geom": generate_linestring(),
        }
        for _ in range(60)
    ]
    return rows + rows[:5]


def _generate_complaints(rng: random.Random) -> list[dict]:
    rows = [
        {
            "complaint_id": n % 130,
            "date_received": rng.choice(COMPLAINT_DATES),
            "product": rng.choice(
                ["Card", "CARD", "card ", "Loans, Misc", "ÉPARGNE", "épargne", "", None]
            ),
            "issue": rng.choice(["Fees", None]),
            "narrative": rng.choice([None, "\n".join(TEXTS), *TEXTS]),
            "company": rng.choice(["A", "a", "B", 'C "Ltd"', "\uffee", "😀", "", None]),
            "outcome": rng.choice(["Open", "Closed", None]),
            "loaded_at": datetime(2018 + n % 3, 1, 1 + n // 130),
        }
        for n in range(400)
    ]
    return rows + rows[:20]


def _trips(rng: random.Random) -> list[dict]:
    vertices = [
        *make_rectangle_ring(0, 0, 4, 4),
        *make_rectangle_ring(1, 1, 2, 2),
        *make_rectangle_ring(4, 0, 8, 4),
        *make_rectangle_ring(6, 2, 10, 6),
    ]
    invalid = [
        (None, 40.7),
        (-74.0, None),
        (float("nan"), 40.7),
        (-74.0, 400.7),
        (-7400.0, 40.7),
        (float("inf"), 0.0),
    ]
    outliers = [(0.0, 0.0), (40.7, -74.0), (180.0, 89.0), (-180.0, -60.0)]

    def generate_endpoint(prefix: str) -> dict:
        typical_point = position(rng.uniform(-3, 10), rng.uniform(-1, 5))
        lon, lat = rng.choice([typical_point] * 150 + vertices + invalid + outliers)
        return {
            f"{prefix}_lon": lon,
            f"{prefix}_lat": lat,
            f"{prefix}_datetime": rng.choice(TRIP_TIMES * 4 + BAD_TRIP_TIMES),
        }

    rows = [
        generate_endpoint("pickup") | generate_endpoint("dropoff") for _ in range(600)
    ]
    return [row | {"trip_id": n} for n, row in enumerate(rows + rows[:150])]


def _generate_zones() -> list[dict]:
    names = [
        ("North", "Dock"),
        ("North", 'Hill, "Upper"'),
        ("South", "Dock"),
        ("South", "dock"),
    ]
    names += [("East", "Void")] * 3
    geometries = [*map(json.dumps, ZONE_GEOMETRIES), "not json"]
    return [
        {
            "zone_id": n,
            "borough": borough,
            "neighborhood": neighborhood,
            "geojson": geometry,
        }
        for n, ((borough, neighborhood), geometry) in enumerate(zip(names, geometries))
    ]


def _generate_zone_files() -> list[dict]:
    polygon_3d = {
        "type": "Polygon",
        "coordinates": [
            [[*vertex, 9.0] for vertex in make_rectangle_ring(-2.5, 0.5, 7.5, 3.5)]
        ],
    }
    features = [
        {
            "type": "Feature",
            "id": 9,
            "geometry": None,
            "properties": {"borough": "Café"},
        },
        {"properties": None, "geometry": ZONE_GEOMETRIES[4], "type": "Feature"},
        {
            "type": "Feature",
            "geometry": ZONE_GEOMETRIES[2],
            "properties": {"neighborhood": 'A "b"', "extra": {"borough": "no"}},
        },
        {
            "type": "Feature",
            "geometry": polygon_3d,
            "properties": {"borough": "B", "neighborhood": "N"},
        },
    ]
    collection = json.dumps({"features": features, "type": "FeatureCollection"})
    texts = {
        "mixed": collection,
        "indented": json.dumps(
            {"type": "FeatureCollection", "features": features[::-1] * 2}, indent=1
        ),
        "empty": json.dumps({"type": "FeatureCollection", "features": []}),
        "other_type": json.dumps({"type": "Topology", "features": features}),
        "cut_short": json.dumps({"type": "FeatureCollection", "features": features})[
            :-1
        ],
        "plain_text": "no zones here",
    }
    return [{"layer": layer, "file_text": text} for layer, text in texts.items()]


def _generate_csv_lines() -> list[dict]:
    files = {
        "violations_a.csv": [
            "Summons Number,Issue Date,Violation County,House Number,Street Name,Fine Amount,Meter Number,Blank",
            '1,01/05/2015,NY, 12 ,"MAIN, ""OLD"" ST",65,2147483647,',
            '"9223372036854775807","",K,,"""",1e2,-2147483648,,extra',
            "",
            "9223372036854775808,01/05/2015",
            '+3,a,b,c,d,.5,"+0000000000000000000007"',
            ",",
            " ",
        ],
        "violations_b.csv": [
            '"Street Name",house number,Summons Number,Code',
            "OAK ST,7,007,2147483648",
            "#1,back\\,8,1",
        ],
        "violations_c.csv": ["Only A Header"],
        "centerlines_a.csv": [
            "the_geom,PhysicalId,L_LOW_HN,L_HIGH_HN,R_LOW_HN,R_HIGH_HN,ST_LABEL,FULL_STREE,BOROCODE,SHAPE_LEN",
            '"LINESTRING (1 2, 3 4)",5,1,9,2,10,"A ""B""", A ,1,NaN',
            ",5.0,,,,,,,2147483648,3",
            '"LINESTRING EMPTY", 5,1',
        ],
        "complaints_a.csv": [
            "date,product,a,b,c,narrative,d,company,outcome,id",
            '2017-03-05,"Loans, Misc",,,,"first ""line""',
            "",
            "2017-03-06,looks,like,a,record,but,is,not",
            'last","and',
            'another",Firm,Open,1',
            "",
            '3/5/17,,,,,"",,',
            "2017-02-30,Card,,,,,,Firm,Open,3,extra",
            '2017-03-05,Card,,,,"short',
            '"',
            "unknown",
        ],
        "complaints_b.csv": ["date,product", "3/5/2017 7:05,Card,,,,back\\slash,,Firm"],
        "yellow_a.csv": [
            "header",
            "V,2015-03-08 02:30:00,x,1,1, -73.9 ,4.07e1,1,N,+180,-90.,9",
            'V,"2015-03-02 10:00:00",x,1,1,"-73,9",NaN,1,N,180.1,1d',
            "V,2015-02-30 10:00:00,x,1,1,.5,1e400",
        ],
        "green_a.csv": [
            "header",
            '2015-03-02 10:00:00,x,40.7,"-74",91,-91,extra',
            "",
            "2015-03-02,x,?,\t1,0x10,-",
        ],
    }
    return [
        {
            "file_name": name,
            "feed": name.split("_")[0],
            "line_no": line_no,
            "line_text": line,
        }
        for name, lines in files.items()
        for line_no, line in enumerate(
            lines, start=16381 if name.endswith("a.csv") else 0
        )
    ]
