"""Secrets in texts: key patterns, and passwords by what they cost to guess.

Patterns find assigned keys, access-key ids and long hexadecimal strings. A
value after a name with a credential word (``password: ...``,
``DB_PASSWORD=...``) that no pattern covers whole is judged by its guess cost: the
cheapest way to write it as known words, dates, repeats, keyboard walks and
brute-force characters, found by dynamic programming over its prefixes. Known
words are those that guessers try first and the most common words of the
documents themselves, which Spark counts outside such values. Placeholders such as ``changeme123`` or ``xxxxxxxx`` are cheap and pass; a real
password is not.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from math import inf, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "guess")
BASE_KINDS = KINDS[:3]
#: Values that take 2 to this power guesses or more are secrets.
SECRET_BITS = 32.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: A name before a separator. Each name is read once, from its first character on.
_NAMED = re.compile(r"""(?<![\w-])([\w-]++)["']?\s{0,4}+[\x20\t]*+(?::|=>?)\s{0,4}+[\x20\t]*+""", re.A)
#: Credential words anywhere in a name (``DB_PASSWORD``), but not the start or end of everyday words (``passenger``).
_CREDENTIAL = re.compile(
    r"(?<!com)pass(?!age|eng|ing|ion|ive|port)|pwd|secret(?!ar)|token(?!i[sz])|api[_-]?key|credential", re.I | re.A)
_VALUE = re.compile(r""""([^"\s]{6,})"|'([^'\s]{6,})'|([^\s"'<>]{6,})""", re.A)
_HINTS = ("pass", "pwd", "secret", "token", "api", "credential")

#: Words that guessers try first, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "login", "master", "secret", "dragon", "monkey", "sunshine",
    "princess", "football", "baseball", "shadow", "superman", "batman", "hello", "freedom", "whatever", "trustno",
    "changeme", "change", "please", "default", "example", "sample", "test", "demo", "user", "guest", "root", "temp",
    "your", "here", "insert", "replace", "none", "null", "undefined", "true", "false", "redacted", "hidden", "dummy",
    "token", "key", "value", "string", "api", "access", "private", "public", "server", "database", "system", "account",
    "summer", "winter", "spring", "autumn", "monday", "friday", "january", "august", "love", "baby", "angel", "lucky",
    "computer", "internet", "service", "company", "office", "house", "coffee", "flower", "orange", "purple", "silver",
    "golden", "tiger", "eagle", "phoenix", "hunter", "killer", "soccer", "hockey", "pass", "word", "pwd", "the", "and",
)
_RANK = {w: log2(k + 2) for k, w in enumerate(COMMON_WORDS)}
#: How many of the documents' words are known, at most.
KNOWN_WORDS = 50_000
_LONGEST = 20
_WORD = re.compile(r"[^\W\d_]{3,%d}" % _LONGEST)
#: Distinct words that a task holds before it passes them on.
_HELD = 500_000
_LOOKS_LIKE = str.maketrans("430157$@!", "aeoistsai")
_DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_LONGEST_UNIT = 8
_KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_KEYS = {c: (x + y / 2, y) for y, row in enumerate(_KEY_ROWS) for x, c in enumerate(row)}
_SEGMENT_BITS = 2.0
_PROSE_BITS = 2.3
#: Letters, each with those that often follow it in English, French, German and Spanish words.
_FOLLOWERS = (
    "aabcdeghijlmnoqrstu belo chio daehinost eabcdeghijklmnopqrstuvwz f gabeost habceghiklnoprstuvwz "
    "iaceilmnopqrtv ja ke laeily mei nabcdeghiklmnopqrstuvwz oabcdegijlmnoqrstu paf qu rabceghiklmnoprstuvwz "
    "sabcdeghijlmoqrtu tabceghilnorstuwz uabceilmnopqrstvx vei wh xaeot yeot zu"
)
_WORD_PAIRS = frozenset(group[0] + after for group in _FOLLOWERS.split() for after in group[1:])


def _character_bits(c: str) -> float:
    """Brute force over the character's class."""
    if c.isdigit():
        return log2(10)
    return log2(26) if c.isascii() and c.isalpha() else log2(33) if c.isascii() else log2(100)


def _walk_ends(text: str) -> list[int]:
    """For each place, where a walk over neighbouring keys from there ends."""
    ends = [len(text)] * len(text)
    for i in range(len(text) - 2, -1, -1):
        a, b = _KEYS.get(text[i]), _KEYS.get(text[i + 1])
        near = a and b and abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1 and a != b
        ends[i] = ends[i + 1] if near else i + 1
    return ends


def _repeats(text: str, unit: int) -> list[int]:
    """For each place, how many characters in a row equal the one ``unit`` later."""
    same = [0] * (len(text) + 1)
    for i in range(len(text) - unit - 1, -1, -1):
        same[i] = same[i + 1] + 1 if text[i] == text[i + unit] else 0
    return same


def _like_words(letters: str) -> bool:
    """Whether at most a quarter of the letter pairs are rare in words. Pairs
    with letters beyond a-z are not judged."""
    pairs = [a + b for a, b in zip(letters, letters[1:])]
    return 4 * sum(p.isascii() and p not in _WORD_PAIRS for p in pairs) <= len(pairs)


def guess_bits(value: str, known: Mapping[str, float] = _RANK, limit: float = inf) -> float:
    """The log2 of the guesses for ``value`` under its cheapest segmentation;
    infinite if that reaches ``limit``.

    ``known`` holds the bits of known words. Runs of letters that are no known
    word but look like words cost as much as prose, so that ordinary words after
    a colon stay cheap.
    """
    low = value.lower()
    # Lower-casing can lengthen a few letters; they then count as they are.
    low = low if len(low) == len(value) else value
    plain, n = low.translate(_LOOKS_LIKE), len(value)
    walks, best = _walk_ends(low), [0.0] + [inf] * n
    repeats = [_repeats(value, unit) for unit in range(1, min(_LONGEST_UNIT, n // 2) + 1)]
    for i in range(n):
        here = best[i]
        if here >= limit:
            continue

        def reach(end: int, bits: float) -> None:
            best[end] = min(best[end], here + bits)

        reach(i + 1, _character_bits(value[i]))
        for end in range(i + 1, min(i + _LONGEST, n) + 1):
            if not plain[end - 1].isalpha():
                break
            bits = known.get(low[i:end], known.get(plain[i:end])) if end > i + 2 else None
            if bits is not None:
                changes = sum(a != b for a, b in zip(value[i:end], plain[i:end]))
                reach(end, _SEGMENT_BITS + bits + min(changes, 3))
        if found := _DATE.match(value, i):
            reach(found.end(), _SEGMENT_BITS + log2(366 * 60))
        for unit, same in enumerate(repeats, 1):
            if same[i] >= unit:
                copies = 1 + same[i] // unit
                reach(i + unit * copies, _SEGMENT_BITS + sum(map(_character_bits, value[i : i + unit])) + log2(copies))
                break
        if walks[i] - i >= 3:
            reach(walks[i], _SEGMENT_BITS + log2(47) + log2(walks[i] - i) + 2)
        if value[i].isalpha() and (i == 0 or not value[i - 1].isalpha()):
            end = i
            while end < n and value[end].isalpha():
                end += 1
            if (value[i + 1 : end].islower() or value[i:end].isupper()) and _like_words(low[i:end]):
                reach(end, _SEGMENT_BITS + _PROSE_BITS * (end - i))
    return best[n] if best[n] < limit else inf


def _credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value after a name with a credential word.

    Names inside a value belong to it, but one that ends it can have a value of
    its own (``credentials: password: ...``).
    """
    done = 0
    for name in _NAMED.finditer(text):
        if name.end() >= done and _CREDENTIAL.search(name[1]) and (value := _VALUE.match(text, name.end())):
            start, done = value.span(value.lastindex)
            yield start, done


def _hinted(text: str) -> bool:
    low = text.lower()
    return any(h in low for h in _HINTS)


def secret_spans(text: str, known: Mapping[str, float] = _RANK) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, by start."""
    hinted = _hinted(text)
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12] if hinted else []
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if hinted:
        base = sorted((start, end) for _, start, end in spans)
        starts, ends = [start for start, _ in base], [0, *accumulate((end for _, end in base), max)]
        for start, end in _credential_values(text):
            end = start + len(text[start:end].rstrip(".,;:)]}"))
            # The second test is whether one base span covers the value whole.
            if end - start >= 6 and ends[bisect_right(starts, start)] < end and guess_bits(text[start:end], known, SECRET_BITS) >= SECRET_BITS:
                spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-case words outside the values of credentials."""
    held: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        held.clear()
        return rows

    for batch in batches:
        for text in batch.column(0):
            text, at = text.as_py() or "", 0
            for start, end in _credential_values(text) if _hinted(text) else ():
                held.update(_WORD.findall(text[at:start].lower()))
                at = end
            held.update(_WORD.findall(text[at:].lower()))
            if len(held) > _HELD:
                yield passed_on()
    yield passed_on()


def known_words(docs: DataFrame, most: int = KNOWN_WORDS) -> dict[str, float]:
    """Bits of the ``most`` common words in the texts, by rank, and of the words
    that guessers try first."""
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ranked = counts.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()["word"].to_pylist()
    found = {word: log2(rank + 2) for rank, word in enumerate(ranked)}
    return found | {word: min(bits, found.get(word, inf)) for word, bits in _RANK.items()}


def find_secrets(docs: DataFrame, redact: bool = False) -> DataFrame:
    """``docs`` with a column ``spans``: an array of kind, start and end.

    Null texts have no spans. With ``redact``, each stretch covered by spans
    becomes ``[secret]`` in ``text``. A column of ``docs`` named ``spans``, in
    any case, is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "spans"]
    known = docs.sparkSession.sparkContext.broadcast(known_words(docs))
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [secret_spans(t, known.value) if t else [] for t in texts]
            columns = {c: batch.column(c) for c in kept}
            if redact:
                columns["text"] = pa.array([_without(t, s) if s else t for t, s in zip(texts, found)], pa.string())
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found]
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(spans, span_type)], [*kept, "spans"])

    schema = docs.select(*kept).schema.add("spans", T.ArrayType(T.StructType.fromDDL("kind string, start long, end long")))
    return docs.select(*kept).mapInArrow(run, schema)


def _without(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def spans_text(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
