"""Format-preserving pseudonyms for personal numbers, dates and addresses.

What a validator accepts (check digits, number ranges, the calendar) is replaced
by another valid value of the same format.  A keyed Feistel network permutes
the values of each format, so under one key equal values stay equal across
documents, different ones stay different, and without the key nothing leads back.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import secrets
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

PATTERN = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<card>[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\3[0-9]{5})"
    r"|(?P<date>(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./](?:19|20)[0-9]{2})"
    r"|(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})"
    r"|(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9]))"
    r"|(?P<phone>(?:(?<!\+)1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})"
    r")(?:(?![\w-])|(?<=-[0-9]{2})(?=T[0-9]{2}:))"  # a date may be followed by a time
    r"|(?P<area>(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4})(?![\w-])"
    r"|(?<![\w+])(?P<abroad>\+[1-9](?:[ .-]?\(?[0-9]\)?){7,14})(?![\w-]|\.[0-9])"
)
COUNTRY = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")
EMAIL = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]{0,62}[A-Za-z0-9])?@(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})")
KINDS = ("card", "date", "ssn", "ip", "phone", "email")


def permuted(value: int, size: int, key: bytes, name: str, back: bool = False) -> int:
    """The place of ``value`` in a keyed permutation of 0 .. size - 1; ``back`` undoes it."""
    left = math.isqrt(size - 1) + 1 if size > 1 else 1
    right = -(-size // left)
    rounds = range(ROUNDS)
    while True:  # walk on until a value of the format comes up
        a, b = divmod(value, right)
        for i in reversed(rounds) if back else rounds:
            other = b if i % 2 == 0 else a
            mask = hashlib.blake2b(f"{name}|{size}|{i}|{other}".encode(), key=key, digest_size=16).digest()
            shift = int.from_bytes(mask, "big") * (-1 if back else 1)
            if i % 2 == 0:
                a = (a + shift) % left
            else:
                b = (b + shift) % right
        value = a * right + b
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The digit that completes a payment card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c in string.digits else c for c in shape)


def _card(found: str, key: bytes, back: bool) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    if check_digit(digits[:-1]) != digits[-1] or not int(digits):
        return None
    n = len(digits) - 1
    body = str(permuted(int(digits[:-1]), 10**n, key, "card", back)).zfill(n)
    return _refill(found, body + check_digit(body))


def _date(found: str, key: bytes, back: bool) -> str | None:
    """Day-first where the calendar allows it; other dates keep a day over 12."""
    parts = re.split("[./-]", found)
    for order in ("ymd",) if len(parts[0]) == 4 else ("dmy", "mdy"):
        try:
            day = datetime.date(*(int(parts[order.index(p)]) for p in "ymd")).toordinal()
        except ValueError:
            continue
        while True:
            day = FIRST_DAY + permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", back)
            new = datetime.date.fromordinal(day)
            if order != "mdy" or new.day > 12:
                break
        texts = {"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
        return _refill(found, "".join(texts[p] for p in order))
    return None


def _ssn(found: str, key: bytes, back: bool) -> str | None:
    area, group, serial = map(int, found.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    area -= 1 + (area > 666)
    value = permuted((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "ssn", back)
    value, serial = divmod(value, 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _ip(found: str, key: bytes, back: bool) -> str | None:
    parts = found.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    value = permuted(int.from_bytes(bytes(map(int, parts)), "big"), 2**32, key, "ip", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _phone(found: str, key: bytes, back: bool) -> str:
    """Numbers with an area or office below 200, which no line has, stay so."""
    digits = re.sub("[^0-9]", "", found)
    if min(digits[-10], digits[-7]) < "2":
        own = digits[-10:]
        while True:
            own = str(permuted(int(own), 10**10, key, "unused phone", back)).zfill(10)
            if min(own[0], own[3]) < "2":
                return _refill(found, digits[:-10] + own)
    area, office, line = int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])
    value = permuted(((area - 200) * 800 + office - 200) * 10_000 + line, 800 * 800 * 10_000, key, "phone", back)
    value, line = divmod(value, 10_000)
    area, office = divmod(value, 800)
    return _refill(found, f"{digits[:-10]}{area + 200}{office + 200}{line:04}")


def _abroad(found: str, key: bytes, back: bool) -> str:
    """All digits after the country's."""
    digits = re.sub("[^0-9]", "", found)
    country = COUNTRY.match(digits)[0]
    if country == "1" and len(digits) == 11:
        return _phone(found, key, back)
    n = len(digits) - len(country)
    own = permuted(int(digits[len(country) :]), 10**n, key, f"phone {country}", back)
    return _refill(found, country + str(own).zfill(n))


def _email(found: str, key: bytes, back: bool) -> str:
    """The name before the @, each character replaced by one of its class."""
    classes = [next((c for c in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if x in c), x) for x in found]
    value, size = 0, 1
    for x, c in zip(found, classes, strict=True):
        value, size = value * len(c) + c.index(x), size * len(c)
    shape = "".join(c[0] for c in classes)
    value = permuted(value, size, key, "email" + shape, back)
    out = []
    for c in reversed(classes):
        value, at = divmod(value, len(c))
        out.append(c[at])
    return "".join(reversed(out))


_REPLACE = {"card": _card, "date": _date, "ssn": _ssn, "ip": _ip, "phone": _phone, "area": _phone, "abroad": _abroad}


def pseudonymous(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """``text`` with pseudonyms, and how many values of each kind were replaced."""
    counts = dict.fromkeys(KINDS, 0)

    def number(match: re.Match) -> str:
        new = _REPLACE[match.lastgroup](match[0], key, back)
        if new is None:
            return match[0]
        counts["phone" if match.lastgroup in ("area", "abroad") else match.lastgroup] += 1
        return new

    def name(match: re.Match) -> str:
        counts["email"] += 1
        return _email(match[0][:-1], key, back) + "@"

    if "@" in text:
        text = EMAIL.sub(name, text)
    return PATTERN.sub(number, text), counts


def with_pseudonyms(documents: DataFrame, key: bytes) -> DataFrame:
    """``documents`` (doc_id, text) with pseudonyms in ``text`` and a count for each kind.

    Missing texts stay missing, with counts of 0.
    """

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(None, dict.fromkeys(KINDS, 0)) if t is None else pseudonymous(t, key) for t in batch["text"]]
            counts = pd.DataFrame([c for _, c in done], columns=list(KINDS), index=batch.index)
            yield pd.concat([batch[["doc_id"]].assign(text=[t for t, _ in done]), counts.add_suffix("s")], axis=1)

    # ids travel as text: pandas turns numbers beside missing ones into floats
    rows = documents.select(F.col("doc_id").cast("string"), "text")
    rows = rows.mapInPandas(replace, "doc_id string, text string, " + ", ".join(f"{k}s long" for k in KINDS))
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def pseudonymous_documents(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with pseudonyms for personal values.

    Give the same ``key`` (up to 64 bytes) to link values across runs; without
    one, each run draws its own.
    """
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return with_pseudonyms(documents, key or secrets.token_bytes(32))
