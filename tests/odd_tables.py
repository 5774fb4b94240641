"""Build a small dataset of edge-case rows. All names, texts and malformed payloads are synthetic."""

from __future__ import annotations

import base64
import json
from datetime import date, datetime, timedelta
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_folder

OPEN_END_DATE = date(9999, 1, 1)
START = datetime(2016, 3, 13, 1, 0)


def chunk(user_id, order, data) -> bytes:
    return json.dumps(
        {"userId": user_id, "type": "audioChunk", "data": data, "order": order}
    ).encode()


def marker(user_id) -> bytes:
    return json.dumps({"userId": user_id, "type": "endOfStream"}).encode()


def make_envelope(payload: bytes) -> bytes:
    return json.dumps(
        {"message": {"data": base64.b64encode(payload).decode()}}
    ).encode()


def notice(bucket, name, content_type="application/pdf") -> bytes:
    return make_envelope(
        json.dumps(
            {"bucket": bucket, "name": name, "contentType": content_type}
        ).encode()
    )


def _make_cyclic_rows(num_rows: int, **columns: list) -> list[dict]:
    """Build rows by cycling through each column's values in lockstep. Different list lengths give more combinations."""
    return [
        dict(zip(columns, values))
        for values in islice(zip(*map(cycle, columns.values())), num_rows)
    ]


def _make_flights() -> list[dict]:
    valid_numbers = [
        "-3.00",
        "14.99",
        "15",
        " 15.00 ",
        "+7.25",
        "0.00",
        "-0.00",
        "007.00",
        "1440.00",
        "62.50",
        "2.00",
    ]
    malformed_numbers = [
        None,
        "",
        " ",
        "NA",
        "1e2",
        ".00",
        "-.00",
        "5.",
        "\t5.00",
        "5.00\n",
    ]
    malformed_numbers += ["NaN", "٣", "1,5", "1.2.00", '"1"', "x.00"]
    dates = [
        date(2015, 1, 1),
        date(2015, 3, 8),
        date(2015, 6, 1),
        date(2015, 8, 31),
        date(2015, 12, 15),
    ]
    return _make_cyclic_rows(
        600,
        flight_id=[2**40 + i for i in range(600)],
        flight_date=[*dates, date(2015, 12, 16), date(2016, 1, 15), None],
        flight_year=["2015", "2015", "15", "", None],
        flight_month=["1", " 03 ", "13", "123456789", "1234567890", "-1", None],
        day_of_month=["1", "08", "NA"],
        reporting_airline=["C01", "C04", "c01", "C01 ", "", None, 'a,"b"\r\nc\\'],
        flight_number=["1", "01"],
        origin=["QAA", "QAA", "Ünï", "", None],
        dest=["QAB", "QAC", "\U0001f600", "￿", "", None],
        dep_time=[
            "2400",
            "930",
            "5",
            "0000",
            "2359",
            "2401",
            "0960",
            "09300",
            " 930",
            "--",
            "+30",
            "",
            None,
        ],
        dep_delay=valid_numbers * 3 + malformed_numbers,
        taxi_out=[*valid_numbers, "28.50", None],
        arr_delay=valid_numbers * 2 + malformed_numbers + ["-40.00"] * 3,
        cancelled=["0.00"] * 7 + ["1.00", "1", "", None],
        diverted=["0.00"] * 14 + ["1.00", "1.00 ", None],
        distance=["100.00", "2048.00", "0.00", "512"] * 4 + [None, "NA", "64.00"],
        carrier_delay=[None, "5.00", "-5.00"],
        weather_delay=[None, "0.00", "3.50", "NA", ""],
    )


def _make_trips() -> list[dict]:
    station_names = [
        "A at at B",
        "A At B",
        " at ",
        "",
        None,
        "A  at  B",
        "A at B",
        "plain",
    ]
    return _make_cyclic_rows(
        420,
        tripduration=[90, 0, -60, 2**53 + 1, None],
        starttime=[datetime(2015, 3, 8, 2, 30), datetime(2014, 1, 1), None],
        stoptime=[datetime(2013, 12, 31, 23, 59), None],
        start_station_id=[1, 2, 2**53 + 1, None],
        start_station_name=station_names,
        end_station_id=[1, 9, None],
        end_station_name=station_names[:7],
        gender=["male", "Male", "male ", "", None, "female", "male"],
    )


def _make_crimes() -> list[dict]:
    base_time = datetime(2006, 2, 14, 4, 15)
    boundary_times = [
        datetime(2006, 3, 1),
        datetime(2006, 2, 28, 23, 59, 59, 999999),
        datetime(2006, 4, 2, 2, 30),
    ]
    return _make_cyclic_rows(
        42,
        crime_id=list(range(42)),
        occurred_at=[
            base_time,
            base_time + timedelta(seconds=1),
            base_time + timedelta(hours=8),
            *boundary_times,
            None,
        ],
        primary_type=["INTIMIDATION", "intimidation", "INTIMIDATION ", "", None],
        description=['a, "b"\r\nc', "", None],
    )


def _make_staff_tables() -> dict[str, list[tuple]]:
    large_id = 2**53 + 1
    recent_date = date(2015, 12, 31)
    old_date = date(2010, 1, 1)
    return {
        "departments": [
            ("a", "Twin"),
            ("b", "Twin"),
            ("c", None),
            ("d", "Vacant"),
            ("e", "Unpaid "),
            ("f", ""),
        ],
        "employees": [
            (1, "Zoë", "D'Arc ", "F", old_date),
            (2, None, "Solo", None, None),
            (3, "\U0001f600" * 14, "x" * 15, "M", recent_date),
            (4, "Zoë", "y" * 27, "", old_date),
            (large_id, "--", "Twin", "M", old_date),
        ],
        "dept_emp": [
            *(
                (employee_id, "a", old_date, OPEN_END_DATE)
                for employee_id in (1, 2, large_id)
            ),
            (1, "b", None, OPEN_END_DATE),
            (3, "c", old_date, OPEN_END_DATE),
            (4, "e", old_date, OPEN_END_DATE),
            (2, "d", old_date, None),
            (2, "nowhere", old_date, OPEN_END_DATE),
        ],
        "dept_manager": [
            (1, "a", recent_date, OPEN_END_DATE),
            (2, "c", None, OPEN_END_DATE),
            (3, "a", old_date, recent_date),
            (77, "a", old_date, OPEN_END_DATE),
        ],
        "salaries": [
            (1, 100, old_date, OPEN_END_DATE),
            (1, 100, recent_date, OPEN_END_DATE),
            (2, 2**31 - 1, old_date, OPEN_END_DATE),
            (3, -(2**31), old_date, OPEN_END_DATE),
            (4, None, old_date, OPEN_END_DATE),
            (77, 5, old_date, OPEN_END_DATE),
            (large_id, 7, old_date, None),
        ],
    }


def _make_messages() -> list[tuple]:
    audio_payloads = [
        *(chunk("gap", 2, "c"), chunk("gap", "000", "a"), marker("gap"), marker("gap")),
        *(
            chunk("", 0, ""),
            chunk("", 1, 'q"\\\n\U0001f600'),
            chunk("", 0, "again"),
            marker(""),
        ),
        *(
            chunk("Gap", 0, "other case"),
            chunk("far", 10**18 - 1, "z"),
            chunk("far", 10**18, "z"),
            marker("far"),
        ),
        *(
            chunk("u", order, "x")
            for order in (-1, 1.5, 1.0, "1\n", " 1", "", None, True)
        ),
        *(
            chunk("u", 0, None),
            chunk(None, 0, "x"),
            chunk(7, 0, 8),
            marker("7"),
            b'{"userId": "u", "type": "ping"}',
        ),
        *(
            None,
            b"",
            b"\xff",
            b"null",
            b"17",
            b"{}",
            b"{'userId': 'u'}",
            b'{"userid": "u"}',
            marker("u")[:-1],
        ),
        *(
            b"[" + marker("u") + b"]",
            marker("u") + b" tail",
            marker("u") * 2,
            marker("u") + b"," + marker("u"),
        ),
        *(
            chunk("gap", 0, "x"),
            chunk("gap", 1, "y"),
            b" \n" + marker("gap") + b"\n",
            chunk("gap", 0, "late"),
        ),
    ]
    upload_payloads = [
        *(
            notice("b", "a b/%+.pdf"),
            notice("b", "a b/%+.pdf"),
            notice("c", "a b/%+.pdf"),
            notice("b", "blank"),
        ),
        *(
            notice("b", "gone"),
            notice(None, "blank"),
            notice("b", "blank", "Application/PDF"),
            notice("b", "x", None),
        ),
        *(
            make_envelope(b"[]"),
            make_envelope(b"\xff{}"),
            make_envelope(b"{}"),
            make_envelope(b"{} tail"),
            make_envelope(b""),
            None,
            b"{",
        ),
        *(b'{"message": "text"}', b'{"message": {}}'),
        *(b'{"message": {"data": "?!*?"}}', b'{"message": {"data": "e30"}}'),
    ]
    messages = [("audio", payload) for payload in audio_payloads] + [
        ("documents", payload) for payload in upload_payloads
    ]
    return [
        (10 * i, topic, i // 2, START + timedelta(minutes=5 * i), payload)
        for i, (topic, payload) in enumerate([*messages, ("Audio", marker("gap"))])
    ]


_TEXTS = [
    "One two. Three four! Five? Six.Seven\teight. \t \r\nOne two.\rRare rare rare",
    "Zoë, d'arc met ZOË D ARC at a at at b; twin twin. Zoe d arc.",
    "LOVE love, not hate; lovely good_bad. Étion don't x² café 007 null",
    '# "quoted", back\\slash\r\nsad ',
    "great sad",
    "... !!! \U0001f600",
    " \t\r\n",
    "",
    None,
]


def _make_tables() -> dict[str, list]:
    object_keys = [
        ("b", "a b/%+.pdf"),
        ("c", "a b/%+.pdf"),
        *(("b", f"n{i}") for i in range(6)),
        ("b", "blank"),
    ]
    content_types = cycle(
        ["application/pdf", "application/pdf", "Application/PDF", None]
    )
    flowers = _make_cyclic_rows(
        90,
        flower_id=list(range(90)),
        species=["a", "b", "A", "a", "b", None],
        sepal_length=[1.0, 5.0, 9.0],
        sepal_width=[1.0, 1.1] * 5 + [None, float("nan"), float("inf")],
        petal_length=[1.0, 5.0, 9.0],
        petal_width=[0.5],
        photo_vector=[[1.0] * 16, [-1.0] * 16, [0.0, 3.0] * 8] * 5
        + [None, [1.0] * 15, [None] * 16],
    )
    return {
        "flights_raw": _make_flights(),
        "bike_trips": _make_trips(),
        "bike_stations": [
            (1, "A at B", date(2012, 2, 29)),
            (2, "", date(2008, 12, 31)),
            (3, None, None),
        ],
        "crimes": _make_crimes(),
        **_make_staff_tables(),
        "topic_messages": _make_messages(),
        "bucket_objects": [
            (i, *key, content_type, body)
            for i, (key, content_type, body) in enumerate(
                zip(object_keys, content_types, _TEXTS)
            )
        ],
        "labelled_texts": _make_cyclic_rows(
            90,
            text_id=list(range(90)),
            content=_TEXTS,
            label=["home", "Home", " ", "", None],
        ),
        "flowers": flowers,
        "documents": _make_cyclic_rows(12, doc_id=list(range(12)), text=_TEXTS),
        "conversations": [
            *_make_cyclic_rows(40, conv_id=[1, -2], turn=[3, None, 0], text=_TEXTS),
            {"conv_id": 5},
        ],
    }


def write(output_dir: Path, *, empty: bool = False) -> str:
    """Write the tables as Parquet using the standard dataset's schemas. If ``empty`` is set, write no rows."""
    for name, rows in _make_tables().items():
        schema = pq.ParquetDataset(f"{data_folder('sf0.001')}/{name}.parquet").schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist([] if empty else records, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
