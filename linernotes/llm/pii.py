"""Replace PII in text with keyed, format-preserving pseudonyms.

For a given key the mapping is deterministic and one-to-one, so referential integrity across
documents is preserved without a lookup table. Uses only DataFrame functions, in a single pass
without a shuffle.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.feistel import permute
from linernotes.llm.pii_formats import FORMATS, PiiFormat, find_matches, replace_matches
from linernotes.llm.rows import let

# A match must not be part of a longer word or number, though a date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z\d])(?<!\d[.-](?=\d))"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z\d]|(?<=\d)[.-]\d)|(?=T\d\d:))"


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    text_column: str = "text",
) -> DataFrame:
    """Pseudonymise PII in ``docs`` and add ``pii_kinds``, listing each replacement's kind in order.

    Matches that fail format validation and all surrounding text are unchanged, and text length is
    preserved. Null or empty text passes through with an empty ``pii_kinds``. Text of any length is
    scanned in full. Rows are processed independently, so duplicates and other columns are
    preserved, except that an existing ``pii_kinds`` is overwritten. Empty input gives empty output.

    Anyone who knows ``key``, or can read its digest in the query plan, can ``restore`` the values.
    """
    result = _replace_pii(F.col(text_column), key, formats, inverse=False)
    result_struct = F.col(text_column)
    return docs.withColumn(text_column, result).withColumns(
        {text_column: result_struct["text"], "pii_kinds": result_struct["kinds"]}
    )


def pseudonymise_text(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Replace PII in a column as ``pseudonymise`` does, returning only the text."""
    return _replace_pii(text, key, formats, inverse=False)["text"]


def restore(text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS) -> Column:
    """Restore text that was pseudonymised with the same ``key`` and ``formats``."""
    return _replace_pii(text, key, formats, inverse=True)["text"]


def _replace_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a struct of the updated ``text`` and the ``kinds`` of the replaced values."""
    if not key:
        raise ValueError("the key must not be empty")
    secret = hashlib.sha256(key.encode()).hexdigest()
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"

    def apply_replacements(replacements: Column) -> Column:
        new_text = F.when(
            F.size(replacements) > 0,
            replace_matches(text, pattern, replacements["value"]),
        )
        kinds = F.coalesce(F.array_compact(replacements["kind"]), F.array())
        return F.struct(new_text.otherwise(text).alias("text"), kinds.alias("kinds"))

    matches = find_matches(text, pattern)
    return let(
        F.transform(
            matches, lambda value: _replace_match(value, secret, formats, inverse)
        ),
        apply_replacements,
    )


def _replace_match(
    value: Column, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a struct of a match's ``kind`` and replacement ``value``.

    Invalid matches keep their original value and get a null kind.
    """
    format_matches = F.array(*(value.rlike(f"^(?:{fmt.pattern})$") for fmt in formats))

    def build_replacement(format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            cases = (
                F.when(format_index == i, build_expr(fmt))
                for i, fmt in enumerate(formats, 1)
            )
            return F.coalesce(*cases)

        def permute_value(encoded: Column) -> Column:
            digits = permute(
                encoded.digits, encoded.radices, secret, encoded.kind, inverse
            )
            formatted = let(
                digits,
                lambda new_digits: dispatch_by_format(
                    lambda fmt: fmt.write(value, new_digits)
                ),
            )
            return F.struct(encoded.kind.alias("kind"), formatted.alias("value"))

        encoded = dispatch_by_format(
            lambda fmt: F.struct(
                F.lit(fmt.kind).alias("kind"),
                fmt.digits(value).cast("array<long>").alias("digits"),
                fmt.radices(value).alias("radices"),
            )
        )
        unchanged = F.struct(
            F.lit(None).cast("string").alias("kind"), value.alias("value")
        )
        is_valid = dispatch_by_format(lambda fmt: fmt.is_valid(value))
        return F.when(is_valid, let(encoded, permute_value)).otherwise(unchanged)

    return let(F.array_position(format_matches, True), build_replacement)
