"""Personal data: e-mail and IP addresses, card and phone numbers, disguised ones too.

Plain identifiers are matched in the text as it stands. Then transducers rewrite
a copy of the text: look-alike characters become Latin, spelled digits become
digits, and "at" and "dot" disguises become signs. Each rewrite keeps where its
output came from, so identifiers found in the copy map back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.folding import FOLD

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
# Possessive repeats and the look-behind keep long digit runs linear; the matches are the same.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Digits as words in English, Spanish, French and German, in order from 0 to 9.
SPELLED = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
DIGITS = {word: str(i) for line in SPELLED for i, word in enumerate(line.split())}
# "met at the dot of nine" is no address: spelled in plain words, one must end in a common domain.
TOP_DOMAINS = frozenset("com org net edu gov info io ai app dev eu de fr es uk it nl ch at us".split())
# "Read more at example.com" is none either: "at" needs a spelled dot after it, or the name of a
# mailbox before it that is introduced as one.
MAILBOX = re.compile(r"(?:mail|correo|courriel|address|adresse|dirección)[:\s]{1,3}$", re.IGNORECASE)
SPOKEN_AT = re.compile(r"\sat\s", re.IGNORECASE)
NO_MAILBOX = frozenset("us me them him her you more here it".split())
AT_WORDS, DOT_WORDS = ("at", "arroba", "arobase"), ("dot", "punto", "punkt", "point")
# A lower-case text holds no disguise but look-alikes if it has none of these words, no sign or "at" in
# brackets, and no "at" before a domain. "At" alone is too common to be a hint.
HINTS = frozenset(DIGITS) | frozenset(DOT_WORDS) | frozenset(AT_WORDS[1:])
BRACKETED = re.compile(r"[\[({<]\s?(?:at|[@.])\s?[\])}>]")
AT_DOMAIN = re.compile(r"at\s[a-z0-9-]+[.][a-z0-9-]")
WORD = re.compile(r"[^\W\d_]+")
INVISIBLE = "­​‌‍⁠﻿"


def _disguise(words: tuple[str, ...], sign: str) -> str:
    any_word = "|".join(words)
    return rf"\s?[\[({{<]\s?(?:{any_word}|{sign})\s?[\])}}>]\s?|\s(?:{any_word})\s"


REWRITES = re.compile(
    f"(?P<at>{_disguise(AT_WORDS, '@')})|(?P<dot>{_disguise(DOT_WORDS, '[.]')})"
    rf"|(?P<digit>\b(?:{'|'.join(sorted(DIGITS, key=len, reverse=True))})\b)|(?P<gone>[{INVISIBLE}])",
    re.IGNORECASE,
)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def _is_card(text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return 14 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(re.sub("[^0-9]", "", text)) <= 15


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by start and then kind; no retry after a match that fails its test."""
    found = [("email", *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if _is_phone(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _is_spoken_email(source: str, before: str, address: str) -> bool:
    """Whether an address spelled in plain words is meant as one; ``before`` is what stands in front of it."""
    if address.rpartition(".")[2].lower() not in TOP_DOMAINS:
        return False
    if not SPOKEN_AT.search(source):
        return True
    spelled_dot = re.search(rf"\s(?:{'|'.join(DOT_WORDS)})\s", source, re.IGNORECASE)
    return bool(spelled_dot or (MAILBOX.search(before) and address.partition("@")[0].lower() not in NO_MAILBOX))


def _joined_numbers(text: str) -> Iterator[Span]:
    """Numbers inside a longer run of digits and spaces, which as a whole is none."""
    for m in PHONE.finditer(text):
        if not _is_phone(m[0]):
            digits, fit = 0, None
            for number in re.finditer("[0-9]+", m[0]):
                digits += len(number[0])
                if digits > 15:
                    break
                fit = m.start() + number.end() if digits >= 10 else None
            if fit:
                yield "phone", m.start(), fit
    for m in CARD.finditer(text):
        if not _is_card(m[0]):
            yield from (("card", m.start() + p.start(), m.start() + p.end()) for p in re.finditer("[0-9]{14,19}", m[0]) if _luhn(p[0]))


def _rewrite(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises; places where its offsets shift, in the copy and in the source."""
    parts, copied, source = [], [0], [0]
    size = last = 0
    for m in REWRITES.finditer(text):
        sign = {"at": "@", "dot": ".", "gone": ""}.get(m.lastgroup, DIGITS.get(m[0].lower(), ""))
        parts += [text[last : m.start()], sign]
        size += m.start() - last
        copied += [size, size + len(sign)]
        source += [m.start(), m.end()]
        size += len(sign)
        last = m.end()
    return "".join([*parts, text[last:]]), copied, source


def _may_hide(folded: str) -> bool:
    """Whether a rewrite could bring out an identifier."""
    lower = folded.lower()
    return bool(
        any(c in folded for c in INVISIBLE)
        or BRACKETED.search(lower)
        or AT_DOMAIN.search(lower)
        or not HINTS.isdisjoint(WORD.findall(lower))
    )


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans with those found behind disguises; offsets are code points, end exclusive.

    An added span never overlaps another span of its kind.
    """
    text = text or ""
    plain = plain_spans(text)
    more: list[Span] = list(_joined_numbers(text)) if re.search("[0-9]", text) else []
    folded = text if text.isascii() else text.translate(FOLD)
    hidden = _may_hide(folded)
    if folded != text or hidden:
        copy, copied, source = _rewrite(folded) if hidden else (folded, [0], [0])

        def back(at: int, end: bool) -> int:
            i = bisect_right(copied, at - end) - 1
            inside = i % 2 == 1  # a rewritten piece counts whole
            return source[i + 1] if inside and end else source[i] if inside else source[i] + at - copied[i]

        for kind, a, b in [*plain_spans(copy), *_joined_numbers(copy)]:
            start, end = back(a, False), back(b, True)
            spoken = kind == "email" and not re.search(r"[@\[({<]", folded[start:end])
            if not spoken or _is_spoken_email(folded[start:end], folded[max(0, start - 20) : start], copy[a:b]):
                more.append((kind, start, end))
    spans = list(plain)
    for kind, a, b in more:
        if not any(k == kind and a < d and c < b for k, c, d in spans):
            spans.append((kind, a, b))
    return plain, sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if text is None:
        return None
    parts, last = [], 0
    for kind, a, b in find_spans(text)[1]:
        if a >= last:
            parts += [text[last:a], f"<{kind}>"]
        last = max(last, b)
    return "".join([*parts, text[last:]])


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_spans(t.as_py()) for t in batch.column("text")]
        as_rows = ([[dict(zip(("kind", "start", "end"), s)) for s in f[i]] for f in found] for i in (0, 1))
        yield pa.record_batch(
            [batch.column("doc_id"), *(pa.array(rows, pa.list_(SPAN)) for rows in as_rows)], ["doc_id", "plain", "spans"]
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: doc_id, plain (spans written plainly) and spans (these and the disguised
    ones), both arrays of (kind, start, end). A null or empty text has none.
    """
    span = "array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id long, plain {span}, spans {span}")


def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``, and ``n_chars`` counted anew."""
    return docs.withColumn("text", F.pandas_udf(_redacted, "string")("text")).withColumn("n_chars", F.length("text").cast("long"))
