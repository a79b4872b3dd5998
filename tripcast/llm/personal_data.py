"""Personal data in texts, also when it is written to escape detection.

Plain e-mail addresses, IP addresses, card and phone numbers are found first. Then a
text that shows signs of disguise is rewritten: lookalike letters and digits become
ASCII, invisible characters vanish, spelled digits become digits, and ``(at)`` and
``dot`` become signs. Each rewriting step records which source characters it stands
for. The same detectors run over the rewritten text, and what they find there is
mapped back to the exact characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import tables

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def emails(text: str) -> list[tuple[int, int]]:
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append((start, domain.end()))
            floor = domain.end()
        at = text.find("@", max(at + 1, floor))
    return found


def ips(text: str) -> list[tuple[int, int]]:
    """Every four parts of a dotted chain of numbers are one candidate."""
    found = []
    for chain in DOTTED.finditer(text):
        parts, start = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in four):
                found.append((start, end))
            start = end + 1
    return found


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])) % 10 == 0


def cards(text: str) -> list[tuple[int, int]]:
    found = []
    for match in GROUPED.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(match.span())
    return found


def phones(text: str) -> list[tuple[int, int]]:
    return [match.span() for match in DIALLED.finditer(text) if 10 <= len(DIGIT.findall(match[0])) <= 15]


def plain_spans(text: str) -> list[Span]:
    """All undisguised identifiers, by start and then kind."""
    found = [(*span, 0) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(*span, 1) for span in ips(text)] + [(*span, 2) for span in cards(text)]
        found += [(*span, 3) for span in phones(text)] if "+" in text else []
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda span: (span[0], span[2]))]


#: Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = str.maketrans("аеорсухіјѕкмтвнԁԛԝАВЕКМНОРСТУХІЈЅαοεινκρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                           "aeopcyxijskmtbhdqwABEKMHOPCTYXIJSaoeivkptuxABEZHIKMNOPTYX")
INVISIBLE = "­​‌‍⁠﻿"
WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
VALUE = {word: str(i) for i, word in enumerate(WORDS)} | {"oh": "0"}
SPELLED = rf"\b(?:{'|'.join(VALUE)})\b"
#: Four spelled digits in a row, perhaps after a spelled plus sign.
NUMBER = re.compile(rf"\b(?=[efnopstz])(?:plus\s+)?{SPELLED}(?:[\s,-]+(?:{SPELLED}|[0-9]+)){{3,}}", re.IGNORECASE)
PART = re.compile(rf"\bplus\s+|{SPELLED}|[\s,-]+", re.IGNORECASE)
BRACKETED = re.compile(r"(?:\(\s*{0}\s*\)|\[\s*{0}\s*\]|\{{\s*{0}\s*\}}|<\s*{0}\s*>)\s*".format(r"(?:at|dot|@|\.)"),
                       re.IGNORECASE)
#: Last parts of addresses with a spoken "at" and a written dot; others are mostly a missing space after a sentence.
ENDINGS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|us|ca"
#: After a spoken dot any word can be the last part, except those that only follow the noun, as in "red dot on top".
NO_ENDING = "on|of|or|if|and|the|that|this|then|with|for|from|but|was|which|where|when"
#: "look at the dot in the corner" is prose, though "in" ends addresses.
NOUN = rf"(?:the|an?|this|that|each|every)\s+dot\s+(?!(?:{ENDINGS})\b)"
#: name at host dot com
SPOKEN = re.compile(rf"(?<![\w.+-])[\w.+-]++(?:\s+dot\s+[\w.+-]++){{0,3}}(?:\s+at\s+(?!{NOUN})|@)"
                    r"[\w-]++(?:(?:\s+dot\s+|\.)[\w-]++)*"
                    rf"(?:\.(?:{ENDINGS})|\s+dot\s+(?!(?:{NO_ENDING})\b)[a-z][a-z0-9-]*[a-z0-9])\b", re.IGNORECASE)
JOINT = re.compile(r"\s+(?:at|dot)\s+", re.IGNORECASE)
#: Numbers joined by dots, where the dots, the digits or both are spelled.
OCTET = rf"(?:[0-9]++|{SPELLED}(?:[\s-]+{SPELLED}){{0,2}})"
SPOKEN_IP = re.compile(rf"(?<![0-9]){OCTET}(?:(?:\s+dot\s+|\.){OCTET}){{3,}}", re.IGNORECASE)
IP_PART = re.compile(rf"\s+dot\s+|{SPELLED}|[\s-]+", re.IGNORECASE)


class Rewritten:
    """A text after some rewriting, with the source span behind each of its characters."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.at, self.source, self.steps = [0], [(0, 0)], [1]

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply ``(start, end, new)`` edits in order; each new character stands for the whole old span."""
        if not edits:
            return
        text, at, source, steps = [], [], [], []
        size = last = 0

        def copy(a: int, b: int) -> None:
            nonlocal size
            text.append(self.text[a:b])
            while a < b:
                part = bisect_right(self.at, a) - 1
                to = min(b, self.at[part + 1] if part + 1 < len(self.at) else b)
                shift = (a - self.at[part]) * self.steps[part]
                at.append(size)
                source.append((self.source[part][0] + shift, self.source[part][1] + shift))
                steps.append(self.steps[part])
                size, a = size + to - a, to

        for start, end, new in edits:
            copy(last, start)
            if new:
                text.append(new)
                at.append(size)
                source.append((self.locate(start)[0], self.locate(end - 1)[1]))
                steps.append(0)
                size += len(new)
            last = end
        copy(last, len(self.text))
        self.text, self.at, self.source, self.steps = "".join(text), at or [0], source or [(0, 0)], steps or [1]

    def locate(self, place: int) -> tuple[int, int]:
        """Source span behind the character at ``place``."""
        part = bisect_right(self.at, place) - 1
        start, end = self.source[part]
        if self.steps[part]:
            start += place - self.at[part]
            end = start + 1
        return start, end


def ascii_form(letter: str) -> str:
    """The ASCII character that ``letter`` looks like, or itself."""
    if letter in INVISIBLE:
        return ""
    digit = unicodedata.digit(letter, None)
    if digit is not None:
        return str(digit)
    plain = unicodedata.normalize("NFKC", letter).translate(LOOKALIKES)
    return plain if len(plain) == 1 and plain.isascii() else letter


UNUSUAL = re.compile(f"[{INVISIBLE}²-¹Ͱ-ۿऀ-෿⁰-₟①-⓿！-～"
                     "\U0001d400-\U0001d7ff]")


def undisguise(text: str) -> Rewritten | None:
    """``text`` without disguises, or None if it shows no sign of any."""
    out = Rewritten(text)
    if not text.isascii() and UNUSUAL.search(text):
        forms = ((m.start(), m.end(), ascii_form(m[0])) for m in UNUSUAL.finditer(text))
        out.replace([edit for edit in forms if edit[2] != text[edit[0]:edit[1]]])
    signs = []
    for m in BRACKETED.finditer(out.text):
        start, floor = m.start(), signs[-1][1] if signs else 0
        while start > floor and out.text[start - 1].isspace():
            start -= 1
        signs.append((start, m.end(), "@" if "at" in m[0].lower() or "@" in m[0] else "."))
    out.replace(signs)
    # Searching is slow; without these words and signs the patterns below could change nothing.
    lower = out.text.lower()
    words = set(lower.split())
    if "at" in words or "dot" in words:
        out.replace([(spoken.start() + m.start(), spoken.start() + m.end(), "@" if "at" in m[0].lower() else ".")
                     for spoken in SPOKEN.finditer(out.text) for m in JOINT.finditer(spoken[0])])
    if "dot" in words or any(f"{digit}." in lower or f".{digit}" in lower for digit in VALUE):
        out.replace([(spoken.start() + m.start(), spoken.start() + m.end(),
                      VALUE.get(m[0].lower(), "." if "dot" in m[0].lower() else ""))
                     for spoken in SPOKEN_IP.finditer(out.text) for m in IP_PART.finditer(spoken[0])])
    out.replace([(number.start() + m.start(), number.start() + m.end(),
                  VALUE.get(m[0].lower(), "+" if m[0][0] in "pP" else " "))
                 for number in NUMBER.finditer(out.text) for m in PART.finditer(number[0])])
    return out if out.text != text else None


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and disguised ones that reach beyond all others, as spans of ``text``.

    A disguise may leave a fragment that looks plain; the whole identifier is then listed too.
    """
    plain = plain_spans(text)
    clear = undisguise(text)
    if clear is None:
        return plain, []
    starts, ends = [span[0] for span in plain], list(accumulate((span[1] for span in plain), max))
    added, covered = [], 0
    for start, end, kind in plain_spans(clear.text):
        span = clear.locate(start)[0], clear.locate(end - 1)[1]
        before = bisect_right(starts, span[0])
        if span[1] > max(covered, ends[before - 1] if before else 0):
            added.append((*span, kind))
            covered = span[1]
    return plain, added


SPANS = "array<struct<start: int, end: int, kind: string, plain: boolean>>"


def personal_spans(texts: pd.Series) -> pd.Series:
    def both(text: str | None) -> list[dict]:
        plain, added = find_spans(text or "")
        spans = [(*span, True) for span in plain] + [(*span, False) for span in added]
        spans.sort(key=lambda span: (span[0], KINDS.index(span[2])))
        return [dict(zip(("start", "end", "kind", "plain"), span)) for span in spans]

    return texts.map(both)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: all spans ``(start, end, kind, plain)`` of each text.

    Offsets count characters of the source, the end is exclusive, and ``plain`` tells
    undisguised finds. Null and empty texts have no spans. An input column
    ``personal_data`` is replaced; rows are neither dropped nor reordered.
    """
    return docs.withColumn("personal_data", F.pandas_udf(personal_spans, SPANS)(F.col(text_col)))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of plain finds, and all spans."""
    found = find_personal_data(tables.read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "personal_data", F.filter("personal_data", lambda s: s["plain"]).alias("base"))
    counts = [count("base", kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))
