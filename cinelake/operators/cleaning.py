"""Parse raw text exports into typed movies and ratings. Malformed values never fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    expr,
    isnull,
    when,
)

from cinelake.functions import cells, literals, text

# A catalog record is valid only if all four of these columns parse.
REQUIRED_COLUMN_PARSERS = {
    "id": cells.integer,
    "release_date": cells.date,
    "vote_average": cells.number,
    "vote_count": cells.integer,
}
_OPTIONAL_COLUMN_PARSERS = {
    "adult": cells.boolean,
    "budget": cells.integer,
    "popularity": cells.number,
    "revenue": cells.number,
    "runtime": cells.number,
    "video": cells.boolean,
}

# Schemas of the export's nested columns.
_COLLECTION_FIELDS = {
    "id": "bigint",
    "name": "string",
    "poster_path": "string",
    "backdrop_path": "string",
}
_LIST_FIELDS = {
    "genres": {"id": "bigint", "name": "string"},
    "production_companies": {"name": "string", "id": "bigint"},
    "production_countries": {"iso_3166_1": "string", "name": "string"},
    "spoken_languages": {"iso_639_1": "string", "name": "string"},
}
NESTED_COLUMNS = ("belongs_to_collection", *_LIST_FIELDS)

# The eight export columns retained after cleaning.
MOVIE_FIELDS = (
    "id",
    "title",
    "belongs_to_collection",
    "genres",
    "release_date",
    "tagline",
    "vote_average",
    "vote_count",
)


def parse_required(raw: DataFrame) -> DataFrame:
    """Cast the required columns to their types; unparseable values become null."""
    return raw.withColumns(
        {name: parse(name) for name, parse in REQUIRED_COLUMN_PARSERS.items()}
    )


def valid_records(raw: DataFrame) -> DataFrame:
    """Cast the required columns and keep records where all parse; other columns remain strings."""
    return parse_required(raw).dropna(subset=list(REQUIRED_COLUMN_PARSERS))


def decode_names(records: DataFrame) -> DataFrame:
    """Add ``genre_names`` and ``collection_name``, each null if its source value is unparseable."""
    decoded = records.withColumns(
        {
            "genre_names": literals.parse_record_list("genres", _LIST_FIELDS["genres"])[
                "name"
            ],
            "collection_name": literals.record(
                "belongs_to_collection", {"name": "string"}
            )["name"],
        }
    )
    # Replace spaces with underscores so a name such as "Space Opera" stays a single term.
    return decoded.withColumn(
        "genre_names",
        expr("""CASE WHEN forall(genre_names, name -> name IS NOT NULL)
                THEN transform(genre_names, name -> replace(name, ' ', '_')) END"""),
    )


def select_movie_columns(
    decoded: DataFrame, keep: Sequence[str] = ("record_no",)
) -> DataFrame:
    """Project the output of :func:`decode_names` to ``keep`` plus the clean movie columns."""
    return decoded.withColumn(
        "tagline_tokens", text.tagline_tokens("tagline")
    ).selectExpr(
        *keep,
        "id",
        "title",
        "collection_name AS belongs_to_collection",
        "coalesce(genre_names, array()) AS genres",
        "release_date",
        "tagline",
        "tagline_tokens",
        "vote_average",
        "vote_count",
    )


def clean_movies(raw: DataFrame, keep: Sequence[str] = ("record_no",)) -> DataFrame:
    """Return one typed movie per valid record, without deduplicating ids or shuffling."""
    return select_movie_columns(decode_names(valid_records(raw)), keep)


def get_rejected_movies(raw: DataFrame) -> DataFrame:
    """Return the records that cleaning drops, listing ``missing`` and ``malformed`` columns."""
    invalid = [
        when(parse(name).isNull(), name)
        for name, parse in REQUIRED_COLUMN_PARSERS.items()
    ]
    missing = [when(isnull(name), name) for name in REQUIRED_COLUMN_PARSERS]
    return (
        raw.filter(coalesce(*invalid).isNotNull())
        .withColumn("missing", array_compact(array(*missing)))
        .withColumn(
            "malformed", array_except(array_compact(array(*invalid)), "missing")
        )
    )


def parse_movies(raw: DataFrame) -> DataFrame:
    """Return every record with all 24 columns typed, including the nested ones."""
    columns = {
        name: parse(name)
        for name, parse in (REQUIRED_COLUMN_PARSERS | _OPTIONAL_COLUMN_PARSERS).items()
    }
    columns |= {
        name: literals.parse_record_list(name, fields)
        for name, fields in _LIST_FIELDS.items()
    }
    columns["belongs_to_collection"] = literals.record(
        "belongs_to_collection", _COLLECTION_FIELDS
    )
    return raw.withColumns(columns)


def parse_ratings(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``user_id``, ``movie_id``, ``rating`` and ``rated_at`` without dropping any records."""
    return records.select(
        *keep,
        cells.integer("userId").alias("user_id"),
        cells.integer("movieId").alias("movie_id"),
        cells.number("rating").alias("rating"),
        cells.integer("`timestamp`").alias("rated_at"),
    )


def clean_ratings(records: DataFrame) -> DataFrame:
    """Parse rating records into typed ``(user_id, movie_id, rating)`` rows."""
    return parse_ratings(records).drop("rated_at")
