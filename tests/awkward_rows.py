"""Edge-case test rows for every input table. All data, including corrupt values, is synthetic."""

import csv
import io
from datetime import date, datetime

from cinelake.sources.tables import MOVIE_COLUMNS

MAX_BIGINT = 2**63 - 1
NOON_TIMESTAMP = 1_650_024_000


def make_raw_movie(record_no: int, *genres: str, **cells) -> dict:
    """Build a valid raw movie record, then apply ``cells`` as field overrides."""
    return {
        "record_no": record_no,
        "id": str(record_no),
        "title": f"Movie {record_no}",
        "genres": repr([{"id": 1, "name": name} for name in genres]),
        "release_date": "2001-02-03",
        "vote_average": "6.0",
        "vote_count": "10.0",
    } | cells


def make_movie_csv(records: list[dict], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, MOVIE_COLUMNS, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def rating(
    user_id, movie_id, value, rated_at=NOON_TIMESTAMP, export_date=date(2022, 4, 16)
) -> dict:
    return {
        "user_id": user_id,
        "movie_id": movie_id,
        "rating": value,
        "rated_at": rated_at,
        "export_date": export_date,
    }


def update(
    update_no: int, day: int, movie_id, *genres: str, withdrawn=False, **cells
) -> dict:
    movie_fields = {} if withdrawn else make_raw_movie(update_no, *genres)
    change_metadata = {
        "update_no": update_no,
        "changed_at": datetime(2023, 1, day),
        "withdrawn": withdrawn,
    }
    return movie_fields | change_metadata | {"id": movie_id} | cells


_ESCAPED_COLLECTION = "{'id': 1, 'name': 'O\\'Hara\\xa0None, {x}', 'poster_path': None}"
_POPULAR_VOTE_FIELDS = {"vote_count": "9e4", "vote_average": "7."}

_MOVIES = [
    make_raw_movie(
        9001,
        "Farce",
        "Farce",
        "farce",
        id=str(MAX_BIGINT),
        title=None,
        **_POPULAR_VOTE_FIELDS,
    ),
    make_raw_movie(
        9002, "Space Opera", id=" -7.9 ", title="", tagline="", release_date="0987"
    ),
    make_raw_movie(
        9003,
        "Farce",
        id="41e1",
        title=' a, "b"\n\\',
        tagline=" Don't  look. ",
        **_POPULAR_VOTE_FIELDS,
    ),
    make_raw_movie(
        9004,
        "Farce",
        id="410.0",
        title="NA",
        tagline=" Don't  look. ",
        **_POPULAR_VOTE_FIELDS,
    ),
    make_raw_movie(
        9005, "Heist", id="410", tagline="ΟΔΟΣ İstanbul été ½½ 🎬\ta\xa0bc"
    ),
    make_raw_movie(
        9006,
        tagline="οδος οδος",
        belongs_to_collection=_ESCAPED_COLLECTION,
        release_date="2019-2",
    ),
    make_raw_movie(
        9007,
        genres="[{'name': 5}]",
        belongs_to_collection=_ESCAPED_COLLECTION,
        vote_count="0",
    ),
    make_raw_movie(
        9008, genres="[{'name': 'Farce'}] x", belongs_to_collection="0.065", tagline="a"
    ),
    make_raw_movie(9009, "", "\U0001f3ac", "Ａ", belongs_to_collection="{'name': ''}"),
    make_raw_movie(
        9010, id="9223372036854775808", release_date="2001-02-30", vote_count=None
    ),
    make_raw_movie(
        9011, id=None, release_date="0000-01-01", vote_average="1e999", vote_count=""
    ),
    make_raw_movie(9012, vote_average="6\n", vote_count="\t1"),
    *(
        make_raw_movie(9100 + n, "Quest", id=f"91{n // 14}", tagline="the same story")
        for n in range(45)
    ),
    *(
        make_raw_movie(9200 + n, "Quest", tagline=f"the same story pair{n // 2}")
        for n in range(40)
    ),
]

_RATINGS = [
    rating(MAX_BIGINT, -MAX_BIGINT, 5.0),
    rating(-1, 9001, 0.5, rated_at=0),
    rating(-1, 9003, 4.25, rated_at=-1),
    rating(-1, 9004, 4.0, rated_at=MAX_BIGINT),
    rating(-2, 9001, 3.0, rated_at=None),
    rating(-2, 9001, 2.0, rated_at=None, export_date=date(2021, 1, 2)),
    rating(-2, 9100, 4.5, rated_at=4_102_444_799),
    rating(-2, 9100, 1.0, rated_at=4_102_444_800),
    *(
        rating(-3, 9001, value)
        for value in (None, float("nan"), float("inf"), 0.49, 5.01)
    ),
    rating(None, None, None, rated_at=None),
    rating(None, None, None, rated_at=None, export_date=date(2023, 1, 2)),
    rating(1, None, 4.0),
    *(rating(-4, movie_id, 4.0) for movie_id in range(9001, 9015)),
    # This user's last row arrives months late and merges two sessions; a gap 1s longer would not.
    rating(-5, 1, 1.0, rated_at=NOON_TIMESTAMP),
    rating(-5, 2, 2.0, rated_at=NOON_TIMESTAMP + 3600),
    rating(-5, 3, 3.0, rated_at=NOON_TIMESTAMP + 5401),
    rating(-5, 1, 4.0, rated_at=NOON_TIMESTAMP + 1800, export_date=date(2022, 12, 31)),
    rating(-6, 1, 2.0),
    rating(-6, 1, 2.0, export_date=date(2023, 1, 1)),
    rating(-6, 1, 5.0, rated_at=NOON_TIMESTAMP - 60, export_date=date(2023, 1, 1)),
    *[rating(-7, 2, 3.5)] * 50,
]

_UPDATES = [
    update(9001, 9, "410", withdrawn=True),
    update(9002, 5, "410", "Stale"),
    update(9003, 3, "9006", withdrawn=True, genres="[{'name': 'Gone'}]"),
    update(20001, 4, "9006.0", "Restored", title=None, **_POPULAR_VOTE_FIELDS),
    update(20002, 6, "777001", "Passing"),
    update(30001, 6, "777001", "Quest", tagline="the same story unheard"),
    update(30001, 6, "777001", "Quest", tagline="the same story unheard"),
    update(30002, 7, "777001", "Invalid", vote_count="NaN"),
    update(30003, 7, None, withdrawn=True),
    update(30004, 7, "777002", tagline="wholly unheard"),
    update(30005, 2, "9006", "Late"),
]

_RATING_HEADER = "userId,movieId,rating,timestamp"

EDGE_CASE_ROWS = {
    "movies_raw": _MOVIES,
    "ratings": _RATINGS,
    "movie_updates": _UPDATES,
    "movie_files": [
        {
            "file_name": "a b+c,%41.csv",
            "csv_text": make_movie_csv(_MOVIES[:30], "\r\n") + "\r\nTrue,,7",
        },
        {"file_name": "header.csv", "csv_text": make_movie_csv([])},
        {"file_name": "nothing.csv", "csv_text": ""},
    ],
    "rating_files": [
        {
            "file_name": "odd.csv",
            "csv_text": _RATING_HEADER
            + '\r\n" 7.0 ",8,"4",1e3\r\n\r\n7,8,4.0,1000,x\r\n,,,\r\n \r\n1,2,"3,5"\r\n1,2,NaN,4',
        },
        {
            "file_name": "again.csv",
            "csv_text": _RATING_HEADER + "\n7,8,4,1000\n7,8,4,-5\n",
        },
        {"file_name": "header.csv", "csv_text": _RATING_HEADER},
        {"file_name": "nothing.csv", "csv_text": ""},
    ],
    "movie_links": [
        {"movie_id": 9001 + n, "catalog_id": catalog_id}
        for n, catalog_id in enumerate(
            [
                str(MAX_BIGINT),
                "-7",
                "410.0",
                " 410",
                None,
                "x",
                "9012",
                "123456789",
                "9006",
                "9009",
            ]
        )
    ]
    + [{"movie_id": 9100, "catalog_id": "910"}],
    "archived_movies": [
        {"id": 1, "genres": genres, "tagline": tagline}
        for genres, tagline in [
            ("[ ]", "['a, b', '', '[\\', 'x\ny']"),
            ("[a,b, , it's]", "['it's']"),
            ("['a','b']", "['a']\n"),
            ("[", "[']"),
        ]
    ],
    "prediction_requests": [
        {"request_id": 9000 + n, "user_id": user_id, "movie_id": movie_id}
        | {"requested_at": datetime(2023, 1, 1)}
        for n, (user_id, movie_id) in enumerate(
            [(None, None), (-3, 1), (1, None), (MAX_BIGINT, -MAX_BIGINT)] * 2
        )
    ],
}
