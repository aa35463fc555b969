"""Jobs for the eight standard reports, each of which writes ``<output>/<report>.json``.

Each job passes its ``thresholds`` to the corresponding function in ``linernotes.reports``.
"""

from pyspark.sql import DataFrame, SparkSession

from linernotes.operators.breakthroughs import HitRule
from linernotes.reports import REPORTS
from linernotes.sources.catalogue import read_tracks
from linernotes.sources.results import ResultFolder
from linernotes.sources.scratch import materialize_locally, resolve_output_folder

_DOCUMENT_REPORT = "instrumental_vs_vocal_genres"


def build_report_kwargs(name: str, thresholds: dict) -> dict:
    """Convert plain threshold values into keyword arguments for the named report."""
    return (
        {"rule": HitRule(**thresholds)} if name == "breakthrough_tracks" else thresholds
    )


def write_report(
    name: str, report: DataFrame, folder: ResultFolder, path: str, recipe=None
) -> int:
    """Write the named report as JSON and return its row count.

    Executors write the records, so a report can be any size. The exception is the genre family
    comparison, whose two rows are collected to the driver and written as a single document.
    """
    if name != _DOCUMENT_REPORT:
        return folder.write_records(path, report, recipe)
    family_rows = report.collect()
    fields = ("genre_count", "genres", "average_popularity")
    document = {
        row.family: {field: row[field] for field in fields} for row in family_rows
    }
    document["conclusion"] = family_rows[0].conclusion
    return folder.write_document(path, document, recipe, len(family_rows))


def _run_catalogue_report(
    name: str, spark: SparkSession, data_dir: str, output: str | None, thresholds: dict
) -> DataFrame:
    report = REPORTS[name](
        read_tracks(spark, data_dir), **build_report_kwargs(name, thresholds)
    )
    folder = ResultFolder(spark, resolve_output_folder(spark, output, name))
    path = f"{name}.json"
    if name == _DOCUMENT_REPORT:
        report = materialize_locally(report)
    write_report(name, report, folder, path)
    return report if name == _DOCUMENT_REPORT else folder.read(path, report.schema)


def top_collaborations(
    spark: SparkSession, data_dir: str, output: str | None = None, **thresholds
) -> DataFrame:
    """Compare each of the ten most frequent collaborations with its least popular member.

    Returns one row per set of artists, regardless of credit order. ``popularity_diff`` is the
    collaboration's mean popularity minus that member's mean on solo listings.
    """
    return _run_catalogue_report(
        "top_collaborations", spark, data_dir, output, thresholds
    )


def breakthrough_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None, **thresholds
) -> DataFrame:
    """Report breakthrough tracks and how their audio features differ from the rest of the album.

    A breakthrough has popularity ``above`` 80 on an album title whose mean is ``below`` 50. Returns
    one row per track, comparing its energy, danceability and valence with the album's other tracks.
    """
    return _run_catalogue_report(
        "breakthrough_tracks", spark, data_dir, output, thresholds
    )


def tempo_sweet_spot(
    spark: SparkSession, data_dir: str, output: str | None = None, **thresholds
) -> DataFrame:
    """Report popularity by tempo range for the five most popular genres.

    Returns one row per genre and range: ``mid`` is 100 to 120 BPM, ``low`` is below 100, and
    ``high`` is everything else, including unknown tempos.
    """
    return _run_catalogue_report(
        "tempo_sweet_spot", spark, data_dir, output, thresholds
    )


def explicit_effect_by_genre(
    spark: SparkSession, data_dir: str, output: str | None = None, **thresholds
) -> DataFrame:
    """Report how explicit content correlates with popularity in each genre.

    Returns one row per genre, with the count and mean popularity of explicit and non-explicit
    listings, the correlation between the flag and popularity, and a label describing it.
    """
    return _run_catalogue_report(
        "explicit_effect_by_genre", spark, data_dir, output, thresholds
    )


def longest_danceable_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None, **thresholds
) -> DataFrame:
    """Compare the ten longest highly danceable listings with their genre's mean popularity.

    Shows whether long tracks are less popular. Returns one row per listing, so a track listed in
    two genres can appear twice. The genre mean covers all listings in the genre.
    """
    return _run_catalogue_report(
        "longest_danceable_tracks", spark, data_dir, output, thresholds
    )


def valence_by_popularity_bin(
    spark: SparkSession, data_dir: str, output: str | None = None, **thresholds
) -> DataFrame:
    """Report the valence of explicit and non-explicit listings by popularity bin.

    Valence measures how positive a track sounds. Returns one row per ten-point bin, with each
    group's count and mean and the difference between the means.
    """
    return _run_catalogue_report(
        "valence_by_popularity_bin", spark, data_dir, output, thresholds
    )


def consistent_artists(
    spark: SparkSession, data_dir: str, output: str | None = None, **thresholds
) -> DataFrame:
    """Report artists with low variance in popularity, along with their genres.

    Returns one row per full artist credit with at least three rated listings and a standard
    deviation below 2, lowest first. A popularity of 0 is treated as unrated.
    """
    return _run_catalogue_report(
        "consistent_artists", spark, data_dir, output, thresholds
    )


def instrumental_vs_vocal_genres(
    spark: SparkSession, data_dir: str, output: str | None = None, **thresholds
) -> DataFrame:
    """Report whether acoustic or instrumental genres are more popular than speech-heavy ones.

    Returns two rows, one per family, each with its genres, the average of their mean popularities
    and the shared ``conclusion``.
    """
    return _run_catalogue_report(
        "instrumental_vs_vocal_genres", spark, data_dir, output, thresholds
    )
