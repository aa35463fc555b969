"""Convert micro-batches of updates into a changelog of additions and retractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.changes import filter_valid_updates
from linernotes.operators.reshape import last_per_key
from linernotes.operators.skew import Lookup
from linernotes.schemas import LISTING_KEY
from linernotes.sources.outputs import Table
from linernotes.streaming.delivery import is_batch_committed

# Extracting a batch's listing keys takes a second pass over it, which is only worthwhile when
# batches change less than this fraction of the stored rows.
_SMALL_BATCH_FRACTION = 0.1


def build_changelog(
    updates: DataFrame, columns: list[str], states: Table, batch_id: int
) -> DataFrame:
    """Return ``columns`` with ``sign`` 1 for each update that becomes its listing's latest state.

    The superseded update is retracted with ``sign`` -1, so signed sums over all batches reflect
    the latest states. Stale and duplicate messages produce no rows. Both the new and superseded
    updates are committed to ``states``, so a batch retried after a restart returns the same rows.
    """
    if not is_batch_committed(states, batch_id):
        changed_states = _get_changed_states(
            filter_valid_updates(updates), columns, states
        )
        changed_states = changed_states.withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        states.upsert(changed_states, _get_latest_states, batch_id=batch_id)
    return (
        states.read()
        .filter(F.col("batch_id") == batch_id)
        .selectExpr(
            *LISTING_KEY, "stack(2, newest, 1, replaced, -1) AS (reading, sign)"
        )
        .filter(F.isnotnull("reading"))
        .select(*LISTING_KEY, "reading.*", "sign")
        .select(*columns, "sign")
    )


def _get_changed_states(
    updates: DataFrame, columns: list[str], states: Table
) -> DataFrame:
    """Return each listing changed by ``updates``, with its ``newest`` and ``replaced`` states.

    Partial aggregation means each task shuffles one row per listing, however often it is updated.
    """
    state_columns = [
        "fetched_at",
        "update_id",
        *(name for name in columns if name not in LISTING_KEY),
    ]
    candidates = updates.select(
        *LISTING_KEY, *state_columns, F.lit(False).alias("is_stored")
    )
    if states.exists:
        stored_states = _prune_states(updates, states)
        candidates = candidates.union(
            stored_states.select(*LISTING_KEY, "newest.*", F.lit(True))
        )
    return (
        candidates.groupBy(*LISTING_KEY)
        .agg(
            F.max(F.when(~F.col("is_stored"), F.struct(*state_columns))).alias(
                "newest"
            ),
            F.max(F.when(F.col("is_stored"), F.struct(*state_columns))).alias(
                "replaced"
            ),
        )
        .filter(
            "replaced IS NULL OR "
            "(newest.fetched_at, newest.update_id) > (replaced.fetched_at, replaced.update_id)"
        )
    )


def _prune_states(updates: DataFrame, states: Table) -> DataFrame:
    """Read the stored states, semi-joined to the keys in ``updates`` once batches are small."""
    stored_row_count = sum(states.facts["part_rows"].values())
    if states.facts["rows_written"] < _SMALL_BATCH_FRACTION * stored_row_count:
        updated_keys = Lookup(updates.select(*LISTING_KEY).distinct(), LISTING_KEY)
        if updated_keys.is_small:
            return updated_keys.attach_to(states.read(), "semi")
    return states.read()


def _get_latest_states(states: DataFrame) -> DataFrame:
    return last_per_key(states, LISTING_KEY, "batch_id")
