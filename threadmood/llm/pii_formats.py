"""PII formats: detection patterns, validation and format-preserving permutation.

Each ``rewrite`` function takes the matched text and ``permute(values, choices)``. It returns a
valid value in the same format, or raises ``ValueError`` if the match fails validation. Punctuation
is never permuted, so a value maps to the same pseudonym regardless of how it is formatted.
"""

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date
from string import ascii_uppercase, digits
from typing import NamedTuple

Permute = Callable[[Sequence, Sequence[Sequence]], list]

# Month names in English, abbreviated English, French, Spanish and German.
MONTHS = (
    "January February March April May June July August September October November December",
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
)
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid area, group and serial numbers for a Social Security number.
SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# IPv4 octet ranges, keyed by digit count.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# IPv6 hextet ranges, indexed by number of significant digits.
HEXTETS = [range(1), *(range(16**size, 16 ** (size + 1)) for size in range(4))]
# IBAN country codes, keyed by the IBAN length registered under ISO 13616.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# A regular, no-break, thin or narrow no-break space.
_SPACE = "[ \xa0\u2009\u202f]"
_SEPARATOR = f"(?:{_SPACE}|[.-])"
# Email address characters: letters, digits, combining accents, and Indic and Thai marks.
_LETTER = r"\w\u0300-\u036f\u0900-\u0963\u0966-\u0e4e"
# The country's registered length delimits an IBAN followed by capitals or digits, such as a BIC.
_REGISTERED_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:{_SPACE}?[0-9A-Z]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
# Require groups of four in lowercase IBANs to avoid matching ordinary words.
_GROUPED_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:{_SPACE}?[0-9A-Z]{{4}}){{{length // 4 - 1}}}"
    + (f"{_SPACE}?[0-9A-Z]{{{length % 4}}}" if length % 4 else "")
    for length, countries in IBAN_COUNTRIES.items()
)
# A global or local IPv6 address.
_IPV6 = "(?ai:(?:[23][0-9a-f]|f[c-e])[0-9a-f]{2}(?:::?[0-9a-f]{1,4}){1,7}(?:::)?)"
_MONTH = f"(?i:{'|'.join(dict.fromkeys(' '.join(MONTHS).lower().split()))})"
_DAY = "[0-9]{1,2}(?:st|nd|rd|th|er)?"
_YEAR = "(?:19|20)[0-9]{2}"

_alphabet_cache: dict[str, str] = {}


class PiiFormat(NamedTuple):
    """One format of a ``kind`` of PII. Every match must contain a digit, ``@`` or colons."""

    kind: str
    pattern: str
    rewrite: Callable[[str, Permute], str]


def luhn_digit(payload: Sequence[str]) -> str:
    """Compute the Luhn check digit for a card number payload."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits that follow an IBAN's country code."""
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _replace_matches(text: str, pattern: str, values: Sequence) -> str:
    """Replace successive ``pattern`` matches with ``values``, zero-padded to the match width."""
    replacements = iter(values)
    return re.sub(
        pattern, lambda match: str(next(replacements)).zfill(len(match[0])), text
    )


def _permute_card(text: str, permute: Permute) -> str:
    industry_digit, *account, check_digit = re.findall("[0-9]", text)
    if luhn_digit([industry_digit, *account]) != check_digit:
        raise ValueError("The check digit is wrong.")
    payload = [industry_digit, *permute(account, [digits] * len(account))]
    return _replace_matches(text, "[0-9]", [*payload, luhn_digit(payload)])


def _permute_iban(text: str, permute: Permute) -> str:
    normalized = "".join(text.split()).upper()
    country, check_digits, account = normalized[:2], normalized[2:4], normalized[4:]
    if iban_check_digits(country, account) != check_digits:
        raise ValueError("The check digits are wrong.")
    choices = [digits if symbol in digits else ascii_uppercase for symbol in account]
    account = "".join(permute(account, choices))
    symbol_pairs = zip(
        "".join(text.split()), country + iban_check_digits(country, account) + account
    )
    return _replace_matches(
        text,
        r"\S",
        [new.lower() if old.islower() else new for old, new in symbol_pairs],
    )


def _permute_ssn(text: str, permute: Permute) -> str:
    return _replace_matches(
        text, "[0-9]+", permute([int(part) for part in text.split("-")], SSN_FIELDS)
    )


def _permute_ipv4(text: str, permute: Permute) -> str:
    parts = text.split(".")
    octets = permute(
        [int(part) for part in parts], [OCTETS[len(part)] for part in parts]
    )
    return _replace_matches(text, "[0-9]+", octets)


def _permute_ipv6(text: str, permute: Permute) -> str:
    """Permute an IPv6 address, preserving the first hextet (the network type) and zero hextets."""
    ipaddress.IPv6Address(text)
    hextets = [int(hextet, 16) for hextet in re.findall("[^:]+", text)]
    nonzero = [hextet for hextet in hextets[1:] if hextet]
    permuted = iter(
        permute(nonzero, [HEXTETS[len(f"{hextet:x}")] for hextet in nonzero])
    )
    hextets[1:] = [hextet and next(permuted) for hextet in hextets[1:]]
    format_spec = "X" if text.isupper() else "x"
    return _replace_matches(
        text, "[^:]+", [format(hextet, format_spec) for hextet in hextets]
    )


def _permute_north_american_phone(text: str, permute: Permute) -> str:
    phone_digits = re.findall("[0-9]", text)
    number = phone_digits[-10:]
    choices = [digits] * 10
    # Area and exchange codes never start with 0 or 1, but accept it as a typo after a country code.
    for position in (0, 3):
        choices[position] = (
            digits[:2] if text[0] == "+" and number[position] < "2" else digits[2:]
        )
    return _replace_matches(
        text, "[0-9]", phone_digits[:-10] + permute(number, choices)
    )


def _permute_international_phone(text: str, permute: Permute) -> str:
    phone_digits = re.findall("[0-9]", text)
    return _replace_matches(
        text,
        "[0-9]",
        phone_digits[:2] + permute(phone_digits[2:], [digits] * len(phone_digits[2:])),
    )


def _has_uppercase_form(symbol: str) -> bool:
    return symbol.upper() != symbol == symbol.upper().lower()


def _get_alphabet(symbol: str) -> str:
    """Return the contiguous range of same-class characters around ``symbol``, e.g. a-z or kana.

    Where uppercase and lowercase code points alternate, uppercase ones are skipped rather than
    ending the range.
    """

    def get_char_class(code_point: int) -> tuple[str, bool]:
        return unicodedata.category(chr(code_point)), _has_uppercase_form(
            chr(code_point)
        )

    if symbol not in _alphabet_cache:
        alphabet = [symbol]
        char_class = get_char_class(ord(symbol))
        for step in (-1, 1):
            code_point = ord(symbol) + step
            while get_char_class(code_point) == char_class or (
                char_class[1] and get_char_class(code_point)[0] == "Lu"
            ):
                alphabet += (
                    chr(code_point) if get_char_class(code_point) == char_class else ""
                )
                code_point += step
        _alphabet_cache.update(dict.fromkeys(alphabet, "".join(sorted(alphabet))))
    return _alphabet_cache[symbol]


def _permute_email(text: str, permute: Permute) -> str:
    prefix, dot, tld = text.rpartition(".")
    symbols = re.findall("[^_.%+@-]", prefix)
    lowercased = [
        old.lower() if old.lower()[0].upper() == old else old for old in symbols
    ]
    permuted = permute(lowercased, list(map(_get_alphabet, lowercased)))
    recased = [
        new if old == lower else new.upper()
        for old, lower, new in zip(symbols, lowercased, permuted)
    ]
    return _replace_matches(prefix, "[^_.%+@-]", recased) + dot + tld


def _permute_date(
    year: int, month: int, day: int, permute: Permute
) -> tuple[int, int, int]:
    (ordinal,) = permute([date(year, month, day).toordinal()], [DATE_ORDINALS])
    return date.fromordinal(ordinal).timetuple()[:3]


def _permute_numeric_date(text: str, permute: Permute) -> str:
    first, second, third = map(int, re.findall("[0-9]+", text))
    if first > 99:
        return _replace_matches(
            text, "[0-9]+", _permute_date(first, second, third, permute)
        )
    if "." not in text and first <= 12:
        year, month, day = _permute_date(third, first, second, permute)
        return _replace_matches(text, "[0-9]+", [month, day, year])
    year, month, day = _permute_date(third, second, first, permute)
    # Without dots, a date only parses as day-first if the day exceeds 12, so cycle-walk to one.
    while "." not in text and day <= 12:
        year, month, day = _permute_date(year, month, day, permute)
    return _replace_matches(text, "[0-9]+", [day, month, year])


def _permute_textual_date(text: str, permute: Permute) -> str:
    month_name = re.search(rf"\b{_MONTH}\b", text)[0]
    # If languages share a month name, prefer an exact-case match, then German if the day has a dot.
    ranked_months = sorted(
        MONTHS[::-1] if "." in text else MONTHS,
        key=lambda months: month_name not in months,
    )
    month_lists = (months.lower().split() for months in ranked_months)
    month_names = next(
        (names for names in month_lists if month_name.lower() in names), []
    )
    day, year = map(int, re.findall("[0-9]+", text))
    year, month, day = _permute_date(
        year, month_names.index(month_name.lower()) + 1, day, permute
    )
    apply_case = (
        str.upper
        if month_name.isupper()
        else str.lower if month_name.islower() else str.title
    )
    rewritten = _replace_matches(text, "[0-9]+", [day, year]).replace(
        month_name, apply_case(month_names[month - 1])
    )
    suffix = "th" if day // 10 == 1 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")
    rewritten = re.sub("[0-9]+(?:st|nd|rd|th)", f"{day}{suffix}", rewritten)
    return re.sub("[0-9]+er", "1er" if day == 1 else str(day), rewritten)


def _with_token_boundaries(pattern: str) -> str:
    """Prevent ``pattern`` from matching inside a word or number. Allows a "T" time suffix."""
    return rf"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{pattern})(?:(?![0-9A-Za-z]|\.[0-9])|(?=T[0-9]))"


# In priority order: if several formats match at the same position, the first valid one is used.
FORMATS = (
    PiiFormat(
        "email",
        rf"(?<![{_LETTER}.%+-])[{_LETTER}.%+-]{{1,64}}+@(?:[{_LETTER}-]{{1,63}}\.){{1,8}}"
        r"(?:[A-Za-z]{2,24}|[^\W\d\x00-\u024f]{2,24})(?![0-9A-Za-z])",
        _permute_email,
    ),
    PiiFormat(
        "iban",
        _with_token_boundaries(f"(?=[A-Z]{{2}}[0-9])(?:{_REGISTERED_IBAN})"),
        _permute_iban,
    ),
    PiiFormat(
        "iban",
        _with_token_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
        ),
        _permute_iban,
    ),
    PiiFormat(
        "iban",
        _with_token_boundaries(f"(?=[A-Za-z][a-z][0-9])(?ai:{_GROUPED_IBAN})"),
        _permute_iban,
    ),
    PiiFormat(
        "card",
        _with_token_boundaries(
            f"[2-9][0-9]{{3}}(?:[0-9]{{9,15}}|(?:{_SEPARATOR}[0-9]{{4}}){{3}})"
        ),
        _permute_card,
    ),
    PiiFormat(
        "card",
        _with_token_boundaries(
            f"3[0-9]{{3}}{_SEPARATOR}[0-9]{{6}}{_SEPARATOR}[0-9]{{4,5}}"
        ),
        _permute_card,
    ),
    PiiFormat(
        "ssn", _with_token_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _permute_ssn
    ),
    PiiFormat(
        "ip", _with_token_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), _permute_ipv4
    ),
    PiiFormat("ip", _with_token_boundaries(_IPV6), _permute_ipv6),
    PiiFormat(
        "phone",
        _with_token_boundaries(
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        _permute_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _with_token_boundaries(r"\+1 ?[0-9]{10}"),
        _permute_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _with_token_boundaries(r"\+[2-9](?:(?:\)?[ .-]?\(?)[0-9]){8,14}"),
        _permute_international_phone,
    ),
    PiiFormat(
        "date",
        _with_token_boundaries(_YEAR + "(?:(?:-[0-9]{2}){2}|(?:/[0-9]{2}){2})"),
        _permute_numeric_date,
    ),
    PiiFormat(
        "date",
        _with_token_boundaries(
            r"(?:(?:[0-9]{1,2}\.){2}|(?:[0-9]{1,2}/){2}|(?:[0-9]{2}-){2})" + _YEAR
        ),
        _permute_numeric_date,
    ),
    PiiFormat(
        "date",
        _with_token_boundaries(rf"(?=\w++ [0-9]){_MONTH} {_DAY},? {_YEAR}"),
        _permute_textual_date,
    ),
    PiiFormat(
        "date",
        _with_token_boundaries(rf"{_DAY}\.? (?:of |de )?{_MONTH},? (?:del? )?{_YEAR}"),
        _permute_textual_date,
    ),
)
