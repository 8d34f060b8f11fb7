"""Finding secrets in text, also those hidden under layers of encoding.

A text is scanned, then everything in it that decodes (percent escapes,
``\\u`` and ``\\x`` escapes, base64, also in wrapped lines, and bytes within it that
are compressed any number of times) is
replaced by what it stands for, and the result is scanned again, until nothing
decodes any more or a layer comes back. Every passage remembers which part of
the original text it came from, so each finding is a span of that text.

Compressed data may unpack to far more than memory holds. What is longer than
``WINDOW`` characters is scanned window by window while it unpacks.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: How the data of common compressed formats begin, and what unpacks them.
GZIP = b"\x1f\x8b"
UNPACKERS: dict[bytes, Callable] = {
    GZIP: lambda: zlib.decompressobj(31), b"x\x01": zlib.decompressobj, b"x^": zlib.decompressobj,
    b"x\x9c": zlib.decompressobj, b"x\xda": zlib.decompressobj, b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor}
UNPACKING_FAILS = (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError)
PIECE = 1 << 20
WINDOW = 1 << 24
OVERLAP = 1 << 16

Span = tuple[int, int, str]


class Passage(NamedTuple):
    """Part of a layer from ``at`` on: copied from ``first`` on, or all decoded from ``first`` to ``last`` in some round."""

    at: int
    first: int
    last: int
    decoded: int


class LongText(list):
    """Kinds of secrets in a text that was too long to keep."""


def scan(text: str) -> list[Span]:
    """Secrets standing in the text as it is: (start, end, kind), ends exclusive."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _is_readable(text: str) -> bool:
    return text.isprintable() or all(c.isprintable() or c in "\t\n\r" for c in text)


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if text and _is_readable(text) else None


def _from_percent(part: str) -> str | None:
    return _readable(unquote_to_bytes(part))


def _from_escapes(part: str) -> str | None:
    codes = re.findall(r"[ux]([0-9A-Fa-f]+)", part)
    units = b"".join(int(c, 16).to_bytes(2, "big") for c in codes)
    try:
        return units.decode("utf-16-be") or None
    except UnicodeDecodeError:
        return None


def _unpack(pieces: Iterator[bytes], start: bytes) -> Iterator[bytes]:
    """What packed pieces unpack to, in pieces of bounded size; streams may follow one another.

    Other data at the end do not count, but gzip data have none.
    """
    unpacker = UNPACKERS[start]()
    for piece in pieces:
        while piece or not getattr(unpacker, "needs_input", True):
            yield unpacker.decompress(piece, PIECE)
            piece = getattr(unpacker, "unconsumed_tail", b"")
            if unpacker.eof:
                piece = unpacker.unused_data
                if not piece.startswith(start):
                    if start == GZIP and piece.strip(b"\0"):
                        raise ValueError("not gzip data to the end")
                    return
                unpacker = UNPACKERS[start]()
    raise EOFError("packed data end early")


def _unpacked(pieces: Iterator[bytes], layers: int) -> Iterator[bytes]:
    """The pieces after taking off that many layers of compression."""
    for _ in range(layers):
        head = b""
        for piece in pieces:
            head += piece
            if len(head) >= 5:
                break
        start = next((x for x in UNPACKERS if head.startswith(x)), None)
        if start is None:
            raise ValueError("not packed")
        pieces = _unpack(chain([head], pieces), start)
    yield from pieces


def _unpacked_text(data: bytes) -> str | LongText | None:
    """The text left when no layer of compression can be taken off any more, None if it is no text."""
    layers, seen = 0, set()
    while True:
        try:
            pieces, head = _unpacked(iter([data]), layers + 1), b""
            while len(head) < PIECE and (piece := next(pieces, None)) is not None:
                head += piece
        except UNPACKING_FAILS:
            break  # It only looks compressed.
        if head in seen:
            break
        seen.add(head)
        layers += 1
    try:
        return _read(_unpacked(iter([data]), layers))
    except UNPACKING_FAILS:
        # Packed data that end early or are damaged further on.
        return None


def _read(pieces: Iterator[bytes]) -> str | LongText | None:
    """The pieces as one text, or what secrets it has if it is longer than a window; None if it is no text."""
    decoder, window, long = codecs.getincrementaldecoder("utf-8")(), [], None
    size = 0
    for piece in pieces:
        part = decoder.decode(piece)
        if not _is_readable(part):
            return None
        window.append(part)
        size += len(part)
        if size >= WINDOW:
            text = "".join(window)
            long = LongText({*(long or ()), *(kind for *_, kind in find_secrets(text)[1])})
            window, size = [text[-OVERLAP:]], OVERLAP
    decoder.decode(b"", final=True)
    text = "".join(window)
    return (text or None) if long is None else LongText({*long, *(kind for *_, kind in find_secrets(text)[1])})


def _from_base64(part: str) -> str | LongText | None:
    plain = part.rstrip("=").replace("-", "+").replace("_", "/")
    if len(plain) % 4 == 1:
        return None
    try:
        data = base64.b64decode(plain + "=" * (-len(plain) % 4))
    except binascii.Error:
        return None
    packed = any(data.startswith(start) for start in UNPACKERS)
    return _unpacked_text(data) if packed else _readable(data)


def _from_lines(text: str) -> Iterator[tuple[int, int, str | LongText]]:
    """(start, end, plain) of base64 that goes on over lines of equal length and a shorter last one."""
    for m in BASE64_LINES.finditer(text):
        lines = [x.span() for x in BASE64_LINE.finditer(text, m.start(), m.end())]
        sizes = [b - a for a, b in lines]
        at = 0
        while at < len(lines):
            full = at + 1
            while full < len(lines) and sizes[full] == sizes[at]:
                full += 1
            after = full
            # The shorter line may also be a word of the text that follows.
            for end in (full + 1, full):
                if (end <= len(lines) and end - at > 1 and sizes[end - 1] <= sizes[at] >= 16
                        and (plain := _from_base64("".join(text[a:b] for a, b in lines[at:end]))) is not None):
                    yield lines[at][0], lines[end - 1][1], plain
                    after = end
                    break
            at = after


DECODERS = ((PERCENT, _from_percent), (ESCAPES, _from_escapes), (BASE64, _from_base64))


def _origin(passages: list[Passage], start: int, end: int) -> tuple[int, int, int]:
    """Where characters ``start`` to ``end`` of a layer came from, and the last round that decoded any of them."""
    low = bisect_right(passages, start, key=lambda p: p.at) - 1
    high = bisect_right(passages, end - 1, low, key=lambda p: p.at) - 1
    a, b = passages[low], passages[high]
    return (a.first if a.decoded else a.first + start - a.at, b.last if b.decoded else b.first + end - b.at,
            max(p.decoded for p in passages[low:high + 1]))


def _unwrap(text: str, passages: list[Passage], rounds: int) -> tuple[str, list[Passage], list[Span]] | None:
    """The text with all that decodes replaced, where its passages came from, and the secrets of texts too long to insert."""
    found = [(m.start(), m.end(), plain) for pattern, decode in DECODERS for m in pattern.finditer(text)
             if (plain := decode(m.group())) is not None]
    found = sorted([*found, *_from_lines(text)], key=lambda f: (f[0], -f[1]))
    if not found:
        return None
    parts, origins, secrets, at, size, here = [], [], [], 0, 0, 0
    for start, end, plain in [*found, (len(text), len(text), "")]:
        if start < at:
            continue
        # Passages that the text between two decoded ones consists of.
        while here < len(passages) and passages[here].at < start:
            p = passages[here]
            begin = max(at, p.at)
            if here + 1 == len(passages) or passages[here + 1].at > begin:
                origins.append(p._replace(at=size + begin - at, first=p.first if p.decoded else p.first + begin - p.at))
            if here + 1 < len(passages) and passages[here + 1].at <= start:
                here += 1
            else:
                break
        parts.append(text[at:start])
        size += start - at
        if end > start:
            first, last, _ = _origin(passages, start, end)
            if isinstance(plain, LongText):
                secrets += [(first, last, kind) for kind in plain]
                plain = " "
            parts.append(plain)
            origins.append(Passage(size, first, last, rounds))
            size += len(plain)
        at = end
    return "".join(parts), origins, secrets


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """(secrets in the text as it is, all secrets with the hidden ones), each by start, then kind.

    A hidden secret's span covers the encoded passages it touches.
    """
    def ordered(spans) -> list[Span]:
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))

    plain = scan(text)
    every, seen, layer, passages, rounds = set(plain), {hash(text)}, text, [Passage(0, 0, len(text), 0)], 1
    while (deeper := _unwrap(layer, passages, rounds)) and hash(deeper[0]) not in seen:
        layer, passages, secrets = deeper
        seen.add(hash(layer))
        every.update(secrets)
        for a, b, kind in scan(layer):
            first, last, decoded = _origin(passages, a, b)
            if decoded == rounds:
                every.add((first, last, kind))
        rounds += 1
    return ordered(plain), ordered(every)


def masked(text: str, spans: list[Span], mask: str) -> str:
    """The text with every span, overlapping ones together, replaced by ``mask``."""
    out, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


SPANS = "array<struct<start:int,end:int,kind:string>>"


def secret_spans(text: Column) -> Column:
    """Struct of ``plain`` and ``spans``, the secrets as they stand and all with hidden ones.

    Both are arrays of (start, end, kind), in code points with exclusive ends. A
    NULL or empty text has none.
    """
    @F.pandas_udf(f"plain {SPANS}, spans {SPANS}")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            found = [find_secrets(t or "") for t in part]
            yield pd.DataFrame({"plain": [f[0] for f in found], "spans": [f[1] for f in found]}, index=part.index)

    return run(text)


def mask_secrets(text: Column, mask: str = "[secret]") -> Column:
    """The text with every secret, hidden ones included, replaced by ``mask``; NULL stays NULL."""
    @F.pandas_udf("string")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([t and masked(t, find_secrets(t)[1], mask) for t in part], index=part.index, dtype=object)

    return run(text)
