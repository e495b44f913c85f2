"""Secret scan: credentials by pattern, and random-looking tokens by statistical tests.

Three patterns find assigned secrets, access keys and long hexadecimal strings.
Beyond them, every long token that mixes letters and digits takes a battery of
randomness tests for the encoding its characters suggest. How well it must do depends
on its length: generated keys and generated ordinary names take the same tests, and the
share of names among those that pass bounds the false finds. So what a text counts as
never depends on the texts around it."""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import cache
from itertools import accumulate
from math import erfc, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import hex_sha256
from ledgerline.sources import tables

KINDS = ("assign", "access", "hex", "random")  # the order of spans with the same start
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
TOKEN = re.compile("[A-Za-z0-9+/_=-]{16,}")
ASSIGNED_CHARS, ACCESS_CHARS = 6, 20
LENGTHS = (16, 20, 24, 28, 32, 40, 48)  # where a new class of token lengths begins
LEVELS = (0.0, 0.001, 0.003, 0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4)  # cut-offs a length class can get
FALSE_SHARE = 0.02
GENERATED = 1_000  # keys, and as many names, of each length class
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _upper_tail(chi2: float, freedom: int) -> float:
    """Chance of a larger chi-squared value (Wilson and Hilferty's approximation)."""
    z = ((max(chi2, 0) / freedom)**(1 / 3) - 1 + 2 / (9 * freedom)) / sqrt(2 / (9 * freedom))
    return erfc(z / sqrt(2)) / 2


def randomness(token: str) -> float:
    """How compatible the token is with uniform draws from its encoding's alphabet:
    a p-value, the smallest of four tests times their number.

    The encoding is the narrowest of hexadecimal, base 32, base 36, base 62 and
    base 64 that has all its characters. Tested are the shares of digits, cases and
    marks, the shares of single characters, the runs of digits and letters, and the
    correlation of neighbouring characters."""
    token = token.rstrip("=")
    n = len(token)
    if n < 8:
        return 0.0
    chars = set(token)
    digits, lower, upper = DIGITS, LOWER, UPPER
    alphabet = next((a for a in (digits + lower[:6], digits + upper[:6], "234567" + upper, digits + lower, digits + upper,
                                 digits + lower + upper) if chars <= set(a)), digits + lower + upper + "+/" if not chars & set("-_") else digits + lower + upper + "-_")
    if not chars <= set(alphabet):
        return 0.0  # marks of both base-64 alphabets
    groups = [sum(c in g for c in alphabet) / len(alphabet) for g in (digits, lower, upper)]
    groups.append(1 - sum(groups))
    counts = [sum(c in g for c in token) for g in (digits, lower, upper)]
    counts.append(n - sum(counts))
    used = [(c, g * n) for c, g in zip(counts, groups) if g > 1e-9]
    tests = [_upper_tail(sum((c - e)**2 / e for c, e in used), len(used) - 1)]
    expected = n / len(alphabet)
    single = sum((token.count(c) - expected)**2 / expected for c in chars) + (len(alphabet) - len(chars)) * expected
    tests.append(_upper_tail(single, len(alphabet) - 1))
    digit = np.array([c in digits for c in token])
    a, b = int(digit.sum()), n - int(digit.sum())
    if a and b:
        runs, mean = 1 + int((digit[1:] != digit[:-1]).sum()), 1 + 2 * a * b / n
        spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        tests.append(erfc(max(abs(runs - mean) - 0.5, 0) / spread / sqrt(2)))
    place = np.array([alphabet.index(c) for c in token], float)
    place -= place.mean()
    total = float(place @ place)
    tests.append(erfc(abs(float(place[1:] @ place[:-1]) / total) * sqrt(n / 2)) if total else 0.0)
    return min(1.0, 4 * min(tests))


def _length_class(token: str) -> int:
    return sum(len(token) >= x for x in LENGTHS) - 1


def _mixed(token: str) -> bool:
    return any(c.isdigit() for c in token) and any(c.isalpha() for c in token)


def _ordinary_name(draw: random.Random, length: int) -> str:
    """A name as people make them, of words that can be spoken, numbers and marks between them."""
    mark, style = draw.choice(("-", "_", "/", "")), draw.choice((str.lower, str.title, str.upper, str.lower))
    parts: list[str] = []
    while sum(map(len, parts)) + len(mark) * len(parts) < length or not _mixed(mark.join(parts)[:length]):
        if draw.random() < 0.35:
            parts.append(str(draw.choice((draw.randrange(10), draw.randrange(100), draw.randrange(1990, 2040), draw.randrange(10_000)))))
        else:
            parts.append(style("".join(draw.choice("bcdfghklmnprstvw") + draw.choice("aeiou") + draw.choice(("", "", "n", "r", "s", "t"))
                                       for _ in range(draw.randrange(1, 5)))))
        if sum(map(len, parts)) > 3 * length:  # no number came early enough
            parts.clear()
    return mark.join(parts)[:length]


def _random_key(draw: random.Random, length: int) -> str:
    alphabet = draw.choice((DIGITS + LOWER, DIGITS + LOWER + UPPER, DIGITS + LOWER + UPPER + "+/", DIGITS + UPPER, DIGITS + LOWER[:6]))
    while not _mixed(key := "".join(draw.choices(alphabet, k=length))):
        pass
    return key


@cache
def cut_offs(false_share: float = FALSE_SHARE) -> tuple[float, ...]:
    """For each length class, the lowest level at which names are at most ``false_share`` of what
    passes, with as many keys as names; the best level where none is good enough."""
    draw, out = random.Random(0), []
    for shortest in LENGTHS:
        names, keys = ([randomness(make(draw, shortest)) for _ in range(GENERATED)] for make in (_ordinary_name, _random_key))
        passing = lambda level: (sum(p >= level for p in names), sum(p >= level for p in keys))
        shares = {level: false / max(1, false + true) for level in LEVELS[1:] for false, true in [passing(level)]}
        out.append(next((level for level, share in shares.items() if share <= false_share), min(shares, key=shares.get)))
    return tuple(out)


def find_secrets(text: str | None, cuts: Sequence[float]) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then by kind. Spans of the
    patterns may overlap; a random-looking token is left out where a pattern has found it."""
    text = text or ""
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_CHARS]
    tokens = [(m.start(), m[0]) for m in TOKEN.finditer(text)]
    for start, token in tokens:
        spans += [("hex", start + m.start(), start + m.end()) for m in HEX.finditer(token)]
    known = sorted(s[1:] for s in spans)
    starts, reach = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
    for start, token in tokens:
        end = start + len(token)
        if _mixed(token) and reach[bisect_left(starts, end)] <= start and randomness(token) >= cuts[_length_class(token)]:
            spans.append(("random", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def span_finder(cuts: Sequence[float]) -> Callable[[Column], Column]:
    """A column function from text to its array of spans; null and empty texts have none."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, cuts)] for t in texts])
    return spans


def redactor(cuts: Sequence[float], mask: str = "[SECRET]") -> Callable[[Column], Column]:
    """A column function that puts ``mask`` in place of each span, overlapping ones together;
    a text without secrets, null included, stays as it is."""
    def redact(text: str | None) -> str | None:
        spans = find_secrets(text, cuts)
        if not spans:
            return text
        parts, at = [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact)
    return redacted


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", span_finder(cut_offs())("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]),
                        hex_sha256(listed(F.filter("found", lambda s: s["kind"] != "random"))).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), count("random"))
