"""Column mappings for the city's CSV exports, by header name or 0-based position."""

VIOLATION_HEADERS = {
    "Summons Number": "summons_number",
    "Issue Date": "issue_date",
    "Violation County": "county",
    "House Number": "house_number",
    "Street Name": "street_name",
}

CENTERLINE_HEADERS = {
    "PHYSICALID": "physicalid",
    "L_LOW_HN": "l_low_hn",
    "L_HIGH_HN": "l_high_hn",
    "R_LOW_HN": "r_low_hn",
    "R_HIGH_HN": "r_high_hn",
    "ST_LABEL": "st_label",
    "FULL_STREE": "full_stree",
    "BOROCODE": "borocode",
    "the_geom": "the_geom",
}

COMPLAINT_FIELDS = {"date_received": 0, "product": 1, "narrative": 5, "company": 7}

TRIP_FIELDS = {
    "yellow": {
        "pickup_datetime": 1,
        "pickup_lon": 5,
        "pickup_lat": 6,
        "dropoff_lon": 9,
        "dropoff_lat": 10,
    },
    "green": {
        "pickup_datetime": 0,
        "pickup_lat": 2,
        "pickup_lon": 3,
        "dropoff_lat": 4,
        "dropoff_lon": 5,
    },
}
