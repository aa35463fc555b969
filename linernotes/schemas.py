"""Fixed schemas of the catalogue's tables, and the column groups used in analyses.

A *listing* is one track under one genre, so a ``track_id`` can occur in many rows.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    StringType,
    StructType,
)


def _build_schema(**type_names: str) -> StructType:
    schema = StructType()
    for name, type_name in type_names.items():
        schema.add(name, type_name)
    return schema


# Listing columns and their types, in the column order of CSV deliveries.
LISTING_SCHEMA = _build_schema(
    number="long",
    track_id="string",
    artists="string",
    album_name="string",
    track_name="string",
    popularity="integer",
    duration_ms="integer",
    explicit="boolean",
    danceability="float",
    energy="float",
    key="integer",
    loudness="float",
    mode="integer",
    speechiness="float",
    acousticness="float",
    instrumentalness="float",
    liveness="float",
    valence="float",
    tempo="float",
    time_signature="integer",
    track_genre="string",
)

# Exclude the row number, which is a storage position rather than an attribute of the listing.
_LISTING_FIELDS = LISTING_SCHEMA.fields[1:]

MESSAGE_SCHEMA = _build_schema(
    update_id="long",
    fetched_at="timestamp_ntz",
    published_at="timestamp_ntz",
    removed="boolean",
)
UPDATE_SCHEMA = StructType(MESSAGE_SCHEMA.fields + _LISTING_FIELDS)
EXPORT_RECORD_SCHEMA = _build_schema(
    record_id="long", file_name="string", record_no="long", raw_text="string"
)
GENRE_SCHEMA = _build_schema(track_genre="string", genre_family="string")
COLUMN_RULE_SCHEMA = _build_schema(
    column_name="string", min_value="double", max_value="double"
)


def _get_listing_columns(*data_types: type[DataType]) -> tuple[str, ...]:
    return tuple(
        field.name
        for field in _LISTING_FIELDS
        if isinstance(field.dataType, data_types)
    )


LISTING_KEY = ("track_id", "track_genre")
LISTING_COLUMNS = _get_listing_columns(DataType)
NUMERIC_COLUMNS = _get_listing_columns(IntegerType, FloatType)
AUDIO_FEATURES = _get_listing_columns(FloatType)
STRING_COLUMNS = _get_listing_columns(StringType)
BOOLEAN_COLUMNS = _get_listing_columns(BooleanType)
