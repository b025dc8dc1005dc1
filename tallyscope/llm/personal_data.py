"""Finding and masking personal data: e-mail and IP addresses, payment cards, phone numbers.

Plain patterns with checks (octets, Luhn sums, digit counts) find what is written the usual way. A
character tagger, trained on labelled spans, adds what the patterns miss: numbers run together, phone
numbers without a country code, spelled-out addresses. It reads every stretch of text in which a span
can pass the checks of its kind. Pattern spans always stay; a tagger span is added where it overlaps
none of them.

NULL and empty texts have no spans. Repeated rows are judged alike, each on its own. Other columns
are passed over, whatever their names (``mask_personal_data`` keeps them as they are).
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.tagger import DIGIT, Tagger, char_classes
from tallyscope.llm.text import blocks, map_documents, with_least_hashes

KINDS = ("email", "ip", "card", "phone")
#: Texts that the tagger is trained on at most, and the longest of them.
TRAINING_ROWS, TRAINING_CHARS = 600, 20_000
TRAINING_WINDOWS, TRAINING_WIDTH = 4000, 96

# Possessive repeats and the look-behind keep long runs of digits linear; they match the same spans.
# The look-behind stands after the first digit: a pattern that begins with a digit is searched for faster.
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"@| dot(?= )")

Span = tuple[int, int, int]  # begin, end, index in KINDS


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the digits have a valid check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[0::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Spans of the plain patterns, by begin and then kind."""
    found: list[Span] = []
    end = last_at = 0
    for match in _AT.finditer(text) if "@" in text else ():
        at = match.start()
        local = text[max(end, text.rfind("@", last_at, at) + 1): at]
        size = len(local) - len(local.rstrip(_LOCAL))
        if size:
            end = match.end()
            found.append((at - size, end, 0))
        last_at = at
    for match in _IP.finditer(text):
        if all(map(_small, match.group().split("."))):
            found.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _digits(match.group())
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*match.span(), 2))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(match.group())) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _plausible(text: str, kind: int) -> bool:
    """Whether a tagged text can be of the kind at all."""
    n = len(_digits(text))
    if kind == 0:
        return 8 <= len(text) <= 100 and n < len(text) / 2 and ("@" in text or " at " in text and " dot " in text)
    if kind == 1:
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(map(_small, parts))
    if kind == 2:
        return 12 <= n <= 19 and luhn(_digits(text))
    return 9 <= n <= 15


def telling_places(text: str, classes: np.ndarray) -> np.ndarray:
    """Places in the text such that whatever is ``_plausible`` holds one of them: every at sign and
    spelled-out dot, and of the digits each ninth and the first of each third number, as cards and
    phones have nine digits at least, and an IP address has four numbers (its first may be cut)."""
    marks = [m.start() for m in _MARK.finditer(text)] if "@" in text or " dot " in text else []
    digit = classes == DIGIT
    numbers = np.flatnonzero(digit[1:] > digit[:-1]) + 1  # but for one at the very begin
    return np.concatenate([np.array(marks, np.int64), np.flatnonzero(digit)[8::9], numbers[2::3]])


def invented_span(rng: random.Random) -> tuple[str, int]:
    """A made-up item of personal data in one of many spellings, and its kind."""
    kind = rng.randrange(4)

    def word(low: int, high: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(low, high)))

    def number(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    if kind == 0:
        local = word(3, 9) + rng.choice(["", ".", "_", "-"]) + rng.choice([word(2, 7), number(rng.randint(1, 3))])
        at, dot = rng.choice([("@", "."), ("@", "."), (" at ", " dot "), (" @ ", ".")])
        return local + at + dot.join([word(3, 9), rng.choice(["com", "org", "net", "de", "fr"])]), kind
    if kind == 1:
        return rng.choice([".", ".", " . "]).join(str(rng.randrange(256)) for _ in range(4)), kind
    if kind == 2:
        body = rng.choice("3456") + number(14)
        body += next(d for d in "0123456789" if luhn(body + d))
        return rng.choice(["", "", " ", "-"]).join(body[k: k + 4] for k in range(0, 16, 4)), kind
    prefix = rng.choice(["+1 ", "+49 ", "+33 ", "+", "", ""])
    return prefix + rng.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}", "{}.{}.{}"]).format(number(3), number(3), number(4)), kind


def training_windows(texts: list[str], count: int, width: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags (0, or kind + 1) of windows cut from ``texts``, labelled with
    their pattern spans; made-up items are put into two thirds of them."""
    rng = random.Random(seed)
    x, y = np.zeros((count, width), np.uint8), np.zeros((count, width), np.int64)
    marked = [(t, pattern_spans(t)) for t in texts if t.strip()] or [("lorem ipsum dolor", [])]
    for n in range(count):
        text, spans = rng.choice(marked)
        near = rng.choice(spans)[0] if spans and rng.random() < 0.5 else rng.randrange(len(text))
        begin = max(0, near - rng.randrange(width))
        piece, tags = text[begin: begin + width], np.zeros(width, np.int64)
        for a, b, kind in spans:
            tags[max(a - begin, 0): max(b - begin, 0)] = kind + 1
        tags = tags[: len(piece)]
        if rng.random() < 0.67:
            item = [(" ", -1)]
            for _ in range(rng.choice([1, 1, 2])):
                item += [invented_span(rng), (" ", -1)]
            spaces = [k for k, c in enumerate(piece) if c == " " and not tags[k]] or [len(piece)]
            at = rng.choice(spaces)
            piece = piece[:at] + "".join(s for s, _ in item) + piece[at:]
            tags = np.concatenate([tags[:at], *(np.full(len(s), k + 1) for s, k in item), tags[at:]])
        piece = piece[:width].ljust(width)
        x[n], y[n, : min(width, len(tags))] = char_classes(piece), tags[:width]
    return x, y


def fit_tagger(docs: DataFrame) -> Tagger:
    """A tagger trained on a bounded sample: the distinct texts with the smallest hashes, half of
    them with digits or an at sign."""
    short = docs.select("text").where(F.length("text").between(1, TRAINING_CHARS))
    texts: set[str] = set()
    for some in (short, short.where(F.col("text").rlike("[0-9@]"))):
        few = with_least_hashes(some, "text", TRAINING_ROWS // 2).distinct()
        texts |= {r.text for r in few.orderBy(F.xxhash64("text"), "text").limit(TRAINING_ROWS // 2).collect()}
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(*training_windows(sorted(texts), TRAINING_WINDOWS, TRAINING_WIDTH))
    return tagger


def find_spans(texts: list[str], tagger: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """Of each text: its pattern spans, and all its spans."""
    classes = [char_classes(t) for t in texts]
    for text, tags in zip(texts, tagger.tag(classes, list(map(telling_places, texts, classes)))):
        base = pattern_spans(text)
        spans = list(base)
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0)) if tags.any() else np.empty(0, np.int64)
        for begin, end in zip(edges.tolist(), edges[1:].tolist()):
            if tags[begin]:
                inner = text[begin:end].strip()
                begin += len(text[begin:end]) - len(text[begin:end].lstrip())
                end = begin + len(inner)
                kind = int(tags[begin]) - 1 if inner else 0
                if inner and _plausible(inner, kind) and all(e <= begin or b >= end for b, e, _ in base):
                    spans.append((begin, end, kind))
        yield base, sorted(spans, key=lambda s: (s[0], s[2]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, pattern spans of each kind, a digest of these, and
    ``spans``, all spans as ``kind:begin:end`` (code points, end exclusive)."""
    tagger = tagger or fit_tagger(docs)

    def run(texts: list[bytes]) -> dict:
        found = list(find_spans([t.decode() for t in texts], tagger))
        made: dict[str, list] = {
            f"n_{kind}": pa.array([sum(s[2] == k for s in base) for base, _ in found], pa.int64())
            for k, kind in enumerate(KINDS)}
        made["base_sha256"] = [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found]
        made["spans"] = [_listed(spans) for _, spans in found]
        return made

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_documents(docs, run, f"{counts}, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are one."""
    kept, at = [], 0
    for begin, end, kind in spans:
        if begin >= at:
            kept += [text[at:begin], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(kept) + text[at:]


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; NULL texts stay NULL."""
    tagger = tagger or fit_tagger(docs)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in blocks(batch.column(at), batch.column(at)):
                plain = [t.decode() for t in texts]
                masked = [mask(t, spans) for t, (_, spans) in zip(plain, find_spans(plain, tagger))]
                part = batch.slice(begin, end - begin)
                column = pa.array(masked, part.column(at).type, mask=np.array(part.column(at).is_null()))
                yield part.set_column(at, part.schema.field(at), column)

    return docs.mapInArrow(run, docs.schema)
