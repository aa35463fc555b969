"""PII formats: how each type is detected, validated, converted to digits and formatted back.

Patterns match on format only, and ``write`` preserves format and length. A pseudonym is therefore
detected as the same PII type at the same position, and also passes validation.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.llm.rows import let

_DIGIT = "[0-9]"
_LETTER_OR_DIGIT = "[A-Za-z0-9]"


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, repl: F.concat_ws("", prefix, repl),
    )
    return F.array_join(segments, "")


def _extract_numbers(value: Column, pattern: str = _DIGIT) -> Column:
    return find_matches(value, pattern).cast("array<long>")


class PiiFormat:
    """Base PII format. By default, every match is valid and all decimal digits are sensitive."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def digits(self, value: Column) -> Column:
        """Return the sensitive part of a valid value as an array of mixed-radix digits."""
        return _extract_numbers(value)

    def radices(self, value: Column) -> Column:
        """Return the radix of each element of ``digits``."""
        return F.array_repeat(F.lit(10), F.size(self.digits(value)))

    def write(self, value: Column, digits: Column) -> Column:
        """Return ``value`` with its sensitive part replaced by ``digits``."""
        return replace_matches(value, _DIGIT, digits)


class PaymentCard(PiiFormat):
    """A Luhn-valid card number of 13 to 19 digits. The first digit (card network) is preserved."""

    kind = "card"
    pattern = (
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    )

    def is_valid(self, value):
        digits = _extract_numbers(value)
        return self._check_digit(_slice_interior(digits, 0)) == F.element_at(digits, -1)

    def digits(self, value):
        return _slice_interior(_extract_numbers(value), 1)

    def write(self, value, digits):
        payload = F.array_prepend(digits, F.left(value, F.lit(1)).cast("long"))
        return replace_matches(
            value, _DIGIT, F.array_append(payload, self._check_digit(payload))
        )

    @staticmethod
    def _check_digit(payload: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            F.reverse(payload),
            lambda d, i: F.when(i % 2 == 0, doubled[d.cast("int")]).otherwise(d),
        )
        return F.pmod(
            -F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x), 10
        )


class Iban(PiiFormat):
    """An IBAN that passes the mod-97 check. The country code and all letters are preserved."""

    kind = "iban"
    pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: (?=[A-Z]*\d)[A-Z\d]{1,4}){1,6})"

    def is_valid(self, value):
        return self._check_digits(value, _strip_prefix(value, 4)) == F.substring(
            value, 3, 2
        )

    def digits(self, value):
        return _extract_numbers(_strip_prefix(value, 4))

    def write(self, value, digits):
        return let(
            replace_matches(_strip_prefix(value, 4), _DIGIT, digits),
            lambda bban: F.concat(
                F.substring(value, 1, 2), self._check_digits(value, bban), bban
            ),
        )

    @staticmethod
    def _check_digits(value: Column, bban: Column) -> Column:
        def update_mod97(remainder: Column, char: Column) -> Column:
            number = F.conv(char, 36, 10).cast("int")
            return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

        rotated = F.concat(bban, F.substring(value, 1, 2), F.lit("00"))
        remainder = F.aggregate(
            find_matches(rotated, _LETTER_OR_DIGIT), F.lit(0), update_mod97
        )
        return F.lpad((98 - remainder).cast("string"), 2, "0")


class SocialSecurityNumber(PiiFormat):
    """A US SSN with an area number up to 899, excluding 666, and no all-zero field."""

    kind = "ssn"
    pattern = r"\d{3}-\d\d-\d{4}"

    def is_valid(self, value):
        return ~value.rlike("^(000|666|9)|-00-|-0000")

    def digits(self, value):
        area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value):
        return F.lit([898, 99, 9999])

    def write(self, value, digits):
        area, group, serial = (digits[i] + 1 for i in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )


class PhoneNumber(PiiFormat):
    """A North American number, or ``+`` and 8 to 15 digits. The country code is preserved."""

    kind = "phone"
    pattern = (
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}-\d{3}-|\d{3}\.\d{3}\.)\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
    )
    _COUNTRY_CODE = r"^(?:\+[17]|\+\d{3}(?=\D)|\+\d\d?|1(?=\D))"

    def digits(self, value):
        return _extract_numbers(F.regexp_replace(value, self._COUNTRY_CODE, ""))

    def write(self, value, digits):
        national = replace_matches(
            F.regexp_replace(value, self._COUNTRY_CODE, ""), _DIGIT, digits
        )
        return F.concat(F.regexp_extract(value, self._COUNTRY_CODE, 0), national)


class IpAddress(PiiFormat):
    """An IPv4 address without leading zeros. Each octet keeps its number of digits."""

    kind = "ip_address"
    pattern = r"\d{1,3}(?:\.\d{1,3}){3}"

    def is_valid(self, value):
        return (F.array_max(_extract_numbers(value, r"\d+")) <= 255) & ~value.rlike(
            r"\b0\d"
        )

    def digits(self, value):
        return F.zip_with(
            _extract_numbers(value, r"\d+"), self._lowest(value), lambda n, low: n - low
        )

    def radices(self, value):
        return self._by_width(value, [10, 90, 156])

    def write(self, value, digits):
        octets = F.zip_with(digits, self._lowest(value), lambda digit, low: digit + low)
        return replace_matches(value, r"\d+", octets)

    def _lowest(self, value: Column) -> Column:
        return self._by_width(value, [0, 10, 100])

    @staticmethod
    def _by_width(value: Column, choices: list[int]) -> Column:
        return F.transform(
            find_matches(value, r"\d+"), lambda n: F.lit(choices)[F.length(n) - 1]
        )


class CalendarDate(PiiFormat):
    """A valid date from 1900 to 2099. A date maps to the same pseudonym in every date format."""

    kind = "date"
    _FIRST_DAY = date(1900, 1, 1)
    # The supported range contains exactly 17 * 4297 days.
    _RADICES = (17, 4297)

    def __init__(self, date_format: str):
        self.layout = date_format
        self.pattern = "".join(
            r"\d" if char.isalpha() else f"[{char}]" for char in date_format
        )

    def is_valid(self, value):
        return self._day(value).between(0, self._RADICES[0] * self._RADICES[1] - 1)

    def digits(self, value):
        radix = self._RADICES[1]
        return let(
            self._day(value), lambda days: F.array(F.floor(days / radix), days % radix)
        )

    def radices(self, value):
        return F.lit(list(self._RADICES))

    def write(self, value, digits):
        days = (digits[0] * self._RADICES[1] + digits[1]).cast("int")
        return F.date_format(F.date_add(F.lit(self._FIRST_DAY), days), self.layout)

    def _day(self, value: Column) -> Column:
        fields = [
            F.substring(value, self.layout.find(f) + 1, len(f))
            for f in ("yyyy", "MM", "dd")
        ]
        return F.datediff(
            F.concat_ws("-", *fields).try_cast("date"), F.lit(self._FIRST_DAY)
        )


class EmailAddress(PiiFormat):
    """An email address. Only ASCII alphanumerics in the local part change; case is preserved."""

    kind = "email"
    pattern = r"[A-Za-z\d][\w.%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}"

    def digits(self, value):
        return F.transform(self._symbols(value), lambda c: F.ascii(c) - self._zero(c))

    def radices(self, value):
        return F.transform(
            self._symbols(value), lambda c: F.when(c < "A", 10).otherwise(26)
        )

    def write(self, value, digits):
        chars = F.zip_with(
            self._symbols(value), digits, lambda c, d: F.char(self._zero(c) + d)
        )
        return replace_matches(value, f"{_LETTER_OR_DIGIT}(?=.*@)", chars)

    @staticmethod
    def _symbols(value: Column) -> Column:
        return find_matches(F.substring_index(value, "@", 1), _LETTER_OR_DIGIT)

    @staticmethod
    def _zero(char: Column) -> Column:
        return F.ascii(F.when(char < "A", "0").when(char < "a", "A").otherwise("a"))


def _slice_interior(numbers: Column, prefix_length: int) -> Column:
    """Drop the first ``prefix_length`` elements and the last element."""
    return F.slice(numbers, prefix_length + 1, F.size(numbers) - prefix_length - 1)


def _strip_prefix(value: Column, prefix_length: int) -> Column:
    return F.substr(value, F.lit(prefix_length + 1))


# If two patterns match at the same position, the one listed first takes precedence.
FORMATS = (
    EmailAddress(),
    Iban(),
    PaymentCard(),
    PhoneNumber(),
    SocialSecurityNumber(),
    IpAddress(),
    CalendarDate("yyyy-MM-dd"),
    CalendarDate("yyyy/MM/dd"),
    CalendarDate("MM/dd/yyyy"),
    CalendarDate("dd.MM.yyyy"),
)
