"""Parse artist credits, which are delimited strings of one or more names.

A credit's *members* are its raw tokens, so ``A;A`` and ``A;`` each have two. Its *artists* are
its distinct, non-empty members.
"""

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"


def split_credit(credit: Column | str, separator: str = SEPARATOR) -> Column:
    """Split a credit into untrimmed members, keeping empty strings and duplicates."""
    return F.split(credit, re.escape(separator))


def is_collaboration(credit: Column | str, separator: str = SEPARATOR) -> Column:
    """Return whether the credit has two or more members."""
    return F.contains(credit, F.lit(separator))


def lineup_key(credit: Column | str, separator: str = SEPARATOR) -> Column:
    """Build an order-independent key by sorting the credit's members."""
    sorted_credit = F.array_join(
        F.sort_array(split_credit(credit, separator)), separator
    )
    return F.coalesce(
        F.when(is_collaboration(credit, separator), sorted_credit), credit
    )


def credited_artists(credit: Column | str, separator: str = SEPARATOR) -> Column:
    """Return the distinct artists in credit order, or null for an empty credit."""
    artists = F.array_distinct(F.array_remove(split_credit(credit, separator), ""))
    # Skip the split for solo credits: they are the majority, and it dominates per-artist scan cost.
    return F.when(is_collaboration(credit, separator), artists).when(
        F.octet_length(credit) > 0, F.array(credit)
    )


def lead_artist(credit: Column | str, separator: str = SEPARATOR) -> Column:
    """Return the first member of a credit."""
    return F.substring_index(credit, separator, 1)


def normalize_name(name: str) -> Column:
    """Normalize a name to Unicode NFC and trim spaces. Deduplicate names before applying this."""
    return F.trim(
        F.coalesce(
            _transform_non_ascii(name, lambda names: names.str.normalize("NFC")), name
        )
    )


def name_key(name: str) -> Column:
    """Build a case-insensitive matching key: the lowercase form of ``normalize_name``."""
    lowercased = _transform_non_ascii(
        name, lambda names: names.str.normalize("NFC").str.lower()
    )
    return F.trim(F.coalesce(lowercased, F.lower(name)))


def _transform_non_ascii(
    name: str, transform: Callable[[pd.Series], pd.Series]
) -> Column:
    """Apply ``transform`` to non-ASCII names, returning null for ASCII names.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """
    is_ascii = F.octet_length(name) == F.length(name)
    return F.pandas_udf(transform, "string")(F.when(~is_ascii, F.col(name)))


def base_title(title: Column | str) -> Column:
    """Lowercase a track title and strip suffixes such as `` - Remastered``."""
    return F.lower(F.trim(F.substring_index(title, " - ", 1)))
