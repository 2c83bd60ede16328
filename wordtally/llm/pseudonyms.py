"""Pseudonyms for personal data that keep a value's format and link equal values.

Each value found is a number in a mixed radix, and a keyed Feistel network permutes the numbers of
that format.  The same value under the same key therefore gets the same pseudonym in every
document and on every machine, and different values never share one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtally.llm.words import Cache, blocks

DIGITS, HEX, BASE32 = "0123456789", "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LETTERS, CAPITALS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
ROUNDS = 8

#: Characters of an IBAN, by country.
IBAN_LENGTHS = """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18
    FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21
    LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27
    ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
""".split()


def _iban_pattern() -> str:
    """An alternative for each length: the country, two check digits, then groups of four."""
    countries: dict[int, list[str]] = {}
    for entry in IBAN_LENGTHS:
        countries.setdefault(int(entry[2:]) - 4, []).append(entry[:2])
    forms = (
        rf"(?:{'|'.join(names)})\d\d(?:[ ]?[A-Z0-9]{{4}}){{{n // 4}}}" + (rf"[ ]?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
        for n, names in countries.items()
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(forms)})"


#: One alternative for each kind of value; the name picks the check and the format.
PATTERN = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]{1,64}(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))
    |(?P<access_key>(?<=(?<!\w)AKIA)[A-Z2-7]{16}(?!\w))
    |(?<!\w)(?:(?i:token|secret|password|passwd|api_?key)\s?[=:]\s?["']?)(?P<secret>[0-9A-Fa-f]{12,128})(?!\w)
    |(?P<phone>(?<=\+)(?:
        3[34](?:[ .-]?\(\d\))?(?:[ .-]?\d){9}
        |49[ .-]?(?:\(\d\)[ ]?)?\d{2,4}[ ./-]?\d{4,8}
        |49(?:[ ./-]?\d){9,11}
        |\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4})(?!\w))
    |(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
    |(?P<iso_date>(?<![\w-])\d{4}-\d\d-\d\d(?:(?=T\d\d:)|(?![\w-])))
    |(?P<dotted_date>(?<![\w.])\d\d\.\d\d\.\d{4}(?!\w|\.\d))
    |(?P<slashed_date>(?<![\w/])\d\d/\d\d/\d{4}(?![\w/]))
    |(?P<social>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    |(?P<iban>(?<!\w)IBAN_FORMS(?!\w))
    |(?P<card>(?<![\w-])(?:\d{13,19}|\d{4}(?:[ ]\d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w|-\d))
    |(?P<national_phone>(?<![\w.,/+-])(?:
        (?:1[ .-])?(?:\([2-9]\d\d\)[ ]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}
        |0[1-9](?:[ .-]?\d\d){4}
        |(?:\(0[1-9]\d{1,3}\)[ ]?|0[1-9]\d{1,3}[ ]?[ /-][ ]?)(?:\d{5,8}|\d{2,4}(?:[ -]\d{2,3}){1,3})
        |01[5-7]\d{8,9}
        |[6-9]\d\d(?:[ .-]\d\d){3}
        |(?<!\d[ ])[6-9]\d\d[ -]\d{3}[ -]\d{3}(?![ ]\d)
        |[67]\d{8})(?!\w|[.,/-]\d))""".replace("IBAN_FORMS", _iban_pattern()),
    re.VERBOSE,
)
_DIGIT = re.compile("[0-9]")
_MARKS = ("@", "=", ":", "AKIA")


def permute(number: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 to ``size`` - 1: a Feistel network, walked until it stays inside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = number >> half, number & mask
        for turn in range(ROUNDS):
            seed = f"{kind}/{size}/{turn}/{right}".encode()
            left, right = right, left ^ (int.from_bytes(hashlib.shake_128(key + seed).digest(width)) & mask)
        number = left << half | right
        if number < size:
            return number


def permute_characters(value: str, key: bytes, kind: str, alphabets: tuple[str, ...]) -> str:
    """Permute all characters found in ``alphabets`` within their alphabet; others stay in place."""
    radix = [next((a for a in alphabets if c in a), "") for c in value]
    number, size = 0, 1
    for c, alphabet in zip(value, radix, strict=True):
        if alphabet:
            number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    shape = "".join(alphabet[:1] or c for c, alphabet in zip(value, radix, strict=True))
    number, out = permute(number, size, key, f"{kind}/{shape}"), []
    for c, alphabet in zip(reversed(value), reversed(radix), strict=True):
        if alphabet:
            number, digit = divmod(number, len(alphabet))
            c = alphabet[digit]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """Check digit for the digits before it."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in account + country + "00")
    return f"{98 - int(number) % 97:02}"


def _refill(shape: str, characters: str) -> str:
    """``characters`` with the separators of ``shape``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    changed = permute_characters(digits[:-1], key, "card", (DIGITS,))
    return _refill(value, changed + luhn_digit(changed))


def _iban(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if iban_check(country, account) != plain[2:4]:
        return None
    changed = permute_characters(account, key, "iban", (DIGITS, CAPITALS))
    return _refill(value, country + iban_check(country, changed) + changed)


def _ip(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip").to_bytes(4)))


def _date(order: str, separator: str) -> Callable[[str, bytes], str | None]:
    def change(value: str, key: bytes) -> str | None:
        part = dict(zip(order, map(int, value.split(separator)), strict=True))
        try:
            day = date(part["y"], part["m"], part["d"])
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        size = (LAST_DAY - FIRST_DAY).days + 1
        new = FIRST_DAY + timedelta(permute((day - FIRST_DAY).days, size, key, "date"))
        return separator.join({"y": f"{new.year}", "m": f"{new.month:02}", "d": f"{new.day:02}"}[c] for c in order)

    return change


def _phone(value: str, key: bytes) -> str:
    country = re.match(r"\d+", value)[0] if re.match(r"\d{1,3}[ (./-]", value) else ""
    digits = re.sub(r"\D", "", value[len(country) :])
    return _refill(value, country + permute_characters(digits, key, "phone" + country, (DIGITS,)))


def _national_phone(value: str, key: bytes) -> str | None:
    """Keeps the digits that make the number valid: trunk prefix, start of the area and of the US exchange."""
    digits = re.sub(r"\D", "", value)
    if digits[0] == "0":
        if not 9 <= len(digits) <= 12:
            return None
        fixed = {0, 1, 2} if digits[1] == "1" else {0, 1}
    else:
        area = max(0, len(digits) - 10)
        fixed = {0} if len(digits) == 9 else {0, area, area + 3}
    shape = "".join(d if i in fixed else "x" for i, d in enumerate(digits))
    free = "".join(d for i, d in enumerate(digits) if i not in fixed)
    changed = iter(permute_characters(free, key, "phone" + shape, (DIGITS,)))
    return _refill(value, "".join(next(changed) if d == "x" else d for d in shape))


def _social(value: str, key: bytes) -> str | None:
    if value[:3] in ("000", "666") or value[0] == "9" or value[4:6] == "00" or value[7:] == "0000":
        return None
    number = permute((int(value[:3]) - 1) * 989901 + (int(value[4:6]) - 1) * 9999 + int(value[7:]) - 1, 899 * 989901, key, "social")
    area, rest = divmod(number, 989901)
    return f"{area + 1:03}-{rest // 9999 + 1:02}-{rest % 9999 + 1:04}"


def _secret(value: str, key: bytes) -> str:
    changed = permute_characters(value.lower(), key, "secret", (HEX,))
    return changed.upper() if value.isupper() else changed


CHANGES: dict[str, Callable[[str, bytes], str | None]] = {
    "email": lambda v, k: permute_characters(v, k, "email", (DIGITS, LETTERS, CAPITALS)),
    "access_key": lambda v, k: permute_characters(v, k, "access_key", (BASE32,)),
    "secret": _secret,
    "phone": _phone,
    "national_phone": _national_phone,
    "ip": _ip,
    "iso_date": _date("ymd", "-"),
    "dotted_date": _date("dmy", "."),
    "slashed_date": _date("mdy", "/"),
    "social": _social,
    "iban": _iban,
    "card": _card,
}


def changes_for(key: str) -> Cache:
    """Pseudonym, or None, for each (kind, value) under a secret key."""
    secret = hashlib.sha256(key.encode()).digest()
    return Cache(lambda found: CHANGES[found[0]](found[1], secret))


def _may_hold(text: str) -> bool:
    return any(mark in text for mark in _MARKS) or bool(_DIGIT.search(text))


def pseudonymise(text: str | None, changes: Cache) -> tuple[str | None, int]:
    """The text with its personal values replaced, and how many were."""
    if not text or not _may_hold(text):
        return text, 0
    lines, count = text.split("\n"), 0  # no value spans lines
    for i, line in enumerate(lines):
        if not _may_hold(line):
            continue
        out, end = [], 0
        for found in PATTERN.finditer(line):
            kind = found.lastgroup
            new = changes[kind, found[kind]]
            if new is not None:
                out += line[end : found.start(kind)], new
                end = found.end(kind)
        lines[i] = "".join(out) + line[end:]
        count += len(out) // 2
    return "\n".join(lines), count


def pseudonyms(key: str, text: str = "text") -> Column:
    """Struct of ``text`` with pseudonyms and ``n_values``, the number of values replaced.

    Replaced: e-mail names, phone numbers (after a plus sign, or as written within the US, France,
    Germany and Spain), IPv4 addresses, payment cards (Luhn), IBANs (mod 97), US social security
    numbers, calendar dates from 1900 to 2099, and hexadecimal tokens and access keys.  Digits
    without separators count as a national phone number only with a trunk 0 or as a Spanish mobile.
    Numbers that fail their check stay.  Null stays null; empty stays empty.
    """

    @F.arrow_udf("text string, n_values int")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        changes = changes_for(key)
        for texts in blocks(batches):
            new, counts = zip(*(pseudonymise(t, changes) for t in texts.to_pylist()), strict=True)
            yield pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(counts, pa.int32())], ["text", "n_values"])

    return replace(F.col(text))
