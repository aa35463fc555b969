"""Publish all profiles and reports to fixed paths in one run, recomputing only stale outputs."""

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators import cleaning, profiles
from linernotes.operators.differences import compare_rows
from linernotes.plans.reporting import build_report_kwargs, write_report
from linernotes.reports import (
    GENRE_REPORTS,
    REPORT_KEYS,
    REPORTS,
    compute_genre_aggregates,
)
from linernotes.schemas import (
    BOOLEAN_COLUMNS,
    LISTING_SCHEMA,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
)
from linernotes.sources import deliveries
from linernotes.sources.catalogue import (
    read_column_rules,
    read_genres,
    read_tracks,
    get_table_path,
)
from linernotes.sources.files import compute_fingerprint
from linernotes.sources.outputs import Table
from linernotes.sources.results import ResultFolder
from linernotes.sources.scratch import (
    materialize_with_metrics,
    resolve_output_folder,
    release_staged,
    stage,
)

# A preview run with a few columns and a larger top k, followed by a run with the default options.
PREVIEW_THEN_FULL = (
    {"k": 25, "numeric": ["popularity", "tempo"], "string": ["artists"], "boolean": []},
    {},
)

# Report values that differ by less than this are treated as equal.
COMPARISON_TOLERANCE = 0.000001

_PROFILE_JOB = "profile_all_columns"

_IMPACT_SCHEMA = (
    "report_name string, raw_rows long, clean_rows long, dropped_rows long, added_rows long, "
    "changed_rows long, same_rows long, changed_columns array<string>"
)


class PublishResult(NamedTuple):
    """The outcome of publishing one ``path``; ``status`` is created, replaced or kept."""

    job_name: str
    path: str
    status: str
    rows: int


def publish(
    listings: DataFrame,
    source: str,
    output: str,
    k: int = 10,
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    string: Sequence[str] = STRING_COLUMNS,
    boolean: Sequence[str] = BOOLEAN_COLUMNS,
    thresholds: Mapping[str, Mapping] | None = None,
) -> list[PublishResult]:
    """Write ``profiles/<column>.json`` for each listed column and ``results/<report>.json``.

    ``source`` is a fingerprint that changes whenever the listings do. ``k`` is the number of top
    collaborations, and ``thresholds`` maps report names to additional options. An output is
    recomputed only if it is missing, or if the source or one of its options has changed. All other
    files are left untouched, including profiles of columns that are no longer listed.
    """
    options = {name: dict((thresholds or {}).get(name, {})) for name in REPORTS}
    if unknown_reports := (thresholds or {}).keys() - options.keys():
        raise ValueError(f"there are no reports named {sorted(unknown_reports)}")
    options["top_collaborations"].setdefault("k", k)
    folder = ResultFolder(listings.sparkSession, output)
    columns_by_kind = {"numeric": numeric, "string": string, "boolean": boolean}
    steps = [partial(_publish_profiles, listings, source, folder, columns_by_kind)]
    steps += [
        partial(_publish_report, listings, source, folder, *report_args)
        for report_args in options.items()
    ]
    return [
        result
        for results in _run_concurrently(folder.spark, steps)
        for result in results
    ]


def publish_table(
    spark: SparkSession, tracks_path: str, output: str, **options
) -> DataFrame:
    """Run ``publish`` on a Parquet listings table with the given options and read the results back.

    Returns one row per ``path`` under ``output``, with its ``status`` and ``record_count``.
    """
    listings = spark.read.schema(LISTING_SCHEMA).parquet(tracks_path)
    results = publish(
        listings, compute_fingerprint(spark, tracks_path), output, **options
    )
    folder = ResultFolder(spark, output)
    path_dfs = [
        folder.read(result.path, "path string").select(F.lit(result.path).alias("path"))
        for result in results
    ]
    counts_by_path = dict(
        reduce(DataFrame.union, path_dfs).groupBy("path").count().collect()
    )
    rows = [
        {"path": path, "status": status, "record_count": counts_by_path.get(path, 0)}
        for _, path, status, _ in results
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: Sequence[Mapping] = PREVIEW_THEN_FULL,
) -> DataFrame:
    """Publish the catalogue's profiles and reports to fixed paths for downstream consumers.

    Each entry of ``runs`` holds the options for one ``publish_table`` run into the same folder.
    The default is a quick preview followed by a full run. Returns one row per run and path.
    """
    tracks_path, output = get_table_path(data_dir, "tracks"), resolve_output_folder(
        spark, output, "published"
    )
    run_logs = [
        publish_table(spark, tracks_path, output, **options).select(
            F.lit(run_number).alias("run_no"), "*"
        )
        for run_number, options in enumerate(runs, 1)
    ]
    return reduce(DataFrame.union, run_logs)


def report_on_csv(
    spark: SparkSession,
    csv_path: str,
    output: str,
    expected_rows: int | None = None,
    **options,
) -> DataFrame:
    """Load CSV files into the table ``output/listings`` and ``publish`` it with the given options.

    A rerun on the same files computes only outputs that are missing or whose options changed. If
    ``expected_rows`` is set, a row count mismatch fails the run.

    Returns one row per job: ``job_name``, ``input_rows`` and its output ``record_count``.
    """
    fingerprint = compute_fingerprint(spark, csv_path)
    table = Table(spark, f"{output}/listings")
    is_loaded = table.facts.get("source") == fingerprint
    if not is_loaded or expected_rows not in (None, table.facts["rows_written"]):
        table.replace(
            deliveries.read_csv(spark, csv_path), expected_rows, source=fingerprint
        )
    counts_by_job = dict.fromkeys([_PROFILE_JOB, *REPORTS], 0)
    for result in publish(table.read(), fingerprint, output, **options):
        counts_by_job[result.job_name] += result.rows
    rows = [
        {
            "job_name": job,
            "input_rows": table.facts["rows_written"],
            "record_count": count,
        }
        for job, count in counts_by_job.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def run_all_reports(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Load the raw delivery, profile it and write all eight reports; safe to stop and restart.

    Schedule this job for each delivery. Returns one row per step, with its input and output row
    counts. Accepts the options of ``publish``: ``k``, per-report ``thresholds``, and the column
    lists ``numeric``, ``string`` and ``boolean``.
    """
    output = resolve_output_folder(spark, output, "reports")
    delivery = deliveries.write_delivery(spark, data_dir, f"{output}/delivery")
    return report_on_csv(
        spark, delivery.current, output, delivery.facts["record_count"], **options
    )


def cleaning_impact_on_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the eight reports on both the raw and the cleaned catalogue, and count the differences.

    Shows which results depend on duplicate, misspelt or invalid values. Returns one row per report,
    with its raw, clean, dropped, added, changed and unchanged row counts and the changed columns.
    Rows that differ are written to ``output/<report>.json`` with their raw and clean values.
    """
    raw = read_tracks(spark, data_dir)
    reference_tables = read_genres(spark, data_dir), read_column_rules(spark, data_dir)
    raw_genre_stats = compute_genre_aggregates(raw)
    clean = stage(
        cleaning.clean_listings(raw, *reference_tables, raw_genre_stats).select(
            *raw.columns
        )
    )
    clean_genre_stats = compute_genre_aggregates(clean)
    folder = ResultFolder(
        spark, resolve_output_folder(spark, output, "cleaning-impact")
    )
    change_kind = F.col("change_kind")

    def build_report(
        name: str, listings: DataFrame, genre_stats: DataFrame
    ) -> DataFrame:
        report_kwargs = {"per_genre": genre_stats} if name in GENRE_REPORTS else {}
        return REPORTS[name](listings, **report_kwargs)

    def diff_report(name: str) -> dict:
        report_versions = build_report(name, raw, raw_genre_stats), build_report(
            name, clean, clean_genre_stats
        )
        diff = compare_rows(*report_versions, REPORT_KEYS[name], COMPARISON_TOLERANCE)
        changed_columns = F.array_distinct(F.flatten(F.collect_set("changed_columns")))
        _, summary = materialize_with_metrics(
            lambda df: folder.write_records(
                f"{name}.json", df.filter(change_kind != "same")
            ),
            diff.withColumnsRenamed({"old": "raw", "new": "clean"}),
            **{f"{side}_rows": F.count(side) for side in ("raw", "clean")},
            **{
                f"{kind}_rows": F.count_if(change_kind == kind)
                for kind in ("dropped", "added", "changed", "same")
            },
            changed_columns=F.sort_array(changed_columns),
        )
        return {"report_name": name, **summary}

    summaries = _run_concurrently(
        spark, [partial(diff_report, name) for name in REPORTS]
    )
    release_staged(clean)
    return spark.createDataFrame(pa.Table.from_pylist(summaries), _IMPACT_SCHEMA)


def _run_concurrently(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run independent steps concurrently so small final stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(REPORTS) + 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _publish_report(
    listings: DataFrame, source: str, folder: ResultFolder, name: str, options: dict
) -> list[PublishResult]:
    bound_args = inspect.signature(REPORTS[name]).bind(
        listings, **build_report_kwargs(name, options)
    )
    bound_args.apply_defaults()
    path = f"results/{name}.json"
    cache_key = [source, *bound_args.args[1:]]
    if (row_count := folder.rows_made_from(path, cache_key)) is not None:
        return [PublishResult(name, path, "kept", row_count)]
    status = "replaced" if folder.holds(path) else "created"
    row_count = write_report(
        name, REPORTS[name](*bound_args.args), folder, path, cache_key
    )
    return [PublishResult(name, path, status, row_count)]


def _publish_profiles(
    listings: DataFrame,
    source: str,
    folder: ResultFolder,
    kinds: Mapping[str, Sequence[str]],
) -> list[PublishResult]:
    results = []
    pending_columns = {kind: [] for kind in kinds}
    for kind, columns in kinds.items():
        for column in columns:
            path, status = f"profiles/{column}.json", "kept"
            if folder.rows_made_from(path, [source, kind]) is None:
                status = "replaced" if folder.holds(path) else "created"
                pending_columns[kind].append(column)
            results.append(PublishResult(_PROFILE_JOB, path, status, 1))
    if any(pending_columns.values()):
        documents = profiles.profile_to_documents(
            profiles.profile_columns(listings, **pending_columns)
        )
        write_steps = [
            partial(
                folder.write_document,
                f"profiles/{column}.json",
                document,
                [source, document["kind"]],
            )
            for column, document in documents.items()
        ]
        _run_concurrently(folder.spark, write_steps)
    return results
