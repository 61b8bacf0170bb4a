"""Credentials in texts, also below layers of encoding.

Three patterns are searched in the text itself and in every layer that can be
unwrapped from it: URL and Unicode escapes, base64 runs (also wrapped ones), and
compressed data inside them. Layers wait in a worklist until nothing new appears. What a layer
shows is reported at every place in the original text that holds it; a base64
run that a text repeats is unwrapped once for all its places.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.tables import read_table

Span = tuple[int, int]
Places = tuple[np.ndarray, np.ndarray] | None  # start and end in the original text, for each character of a layer

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_VALUE = 6  # shortest value that counts
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# An escape character that was itself escaped many times over is resolved in one step.
DEEP_URL, DEEP_UNICODE = re.compile(r"%(?:25){8,}"), re.compile(r"\\u005[Cc](?:u005[Cc]){8,}")
URL_ESCAPES = re.compile(rf"(?:{DEEP_URL.pattern}|%[0-9A-Fa-f]{{2}})+")
UNICODE_ESCAPES = re.compile(rf"(?:{DEEP_UNICODE.pattern}|\\u[0-9A-Fa-f]{{4}})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
SHORTEST_RUN = 16
# Columns at which encoders wrap; lines of another equal length may also be separate values.
WRAPPED_AT = (60, 64, 72, 76)

# Compressed data may open to any size: it is read, opened and searched in parts (bytes).
READ, PART = 2**14, 2**20
# The last place where text can be cut: no credential, escape or base64 run goes on over it.
LAST_BREAK = re.compile(r"""(?s).*(?:[^A-Za-z0-9+/_.=\-"':%\\\s]|[G-Zg-z]\x20(?=[A-Za-z]))""")
IN_RUN = re.compile(r"[A-Za-z0-9+/_\-\r\n\x20\t]*")
OVERLAP = 2**16  # characters that are searched again where text without such a place is cut


def find(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of each credential in ``text`` as it stands."""
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= ASSIGNED_VALUE:
            yield m.start(), 0, m.end()
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end()


def _place(places: Places, start: int, end: int) -> Span:
    """Where ``start`` to ``end`` of a layer lies in the original text."""
    return (start, end) if places is None else (int(places[0][start]), int(places[1][end - 1]))


def _unescaped(text: str, escapes: re.Pattern, decode: Callable[[str], str], places: Places) -> tuple[str, Places]:
    """``text`` with its escapes resolved, and where each of its characters lies in the original."""
    starts, ends = (np.arange(len(text)), np.arange(1, len(text) + 1)) if places is None else places
    parts, begins, finishes, at = [], [], [], 0
    for m in escapes.finditer(text):
        decoded = decode(m.group())
        parts += [text[at : m.start()], decoded]
        begins += [starts[at : m.start()], np.full(len(decoded), starts[m.start()])]
        finishes += [ends[at : m.start()], np.full(len(decoded), ends[m.end() - 1])]
        at = m.end()
    inner = "".join([*parts, text[at:]])
    return inner, (np.concatenate([*begins, starts[at:]]), np.concatenate([*finishes, ends[at:]]))


def _from_url(run: str) -> str:
    return bytes.fromhex(DEEP_URL.sub("%25", run).replace("%", "")).decode("utf-8", "replace")


def _from_unicode(run: str) -> str:
    return bytes.fromhex(DEEP_UNICODE.sub(r"\\u005c", run).replace("\\u", "")).decode("utf-16-be", "replace")


def _runs(text: str) -> Iterator[tuple[int, int, list[Span]]]:
    """(start, end, lines) of each base64 run in ``text``.

    A run goes on over line breaks as long as its lines are full; the last may
    be shorter. ``lines`` are those that may also stand for themselves; they
    come as runs of their own, too.
    """
    for m in BASE64.finditer(text):
        if "\n" not in m.group():
            yield *m.span(), []
            continue
        lines = [line.span() for line in BASE64_LINE.finditer(text, *m.span())]
        sizes = [end - start for start, end in lines]
        first = 0
        while first < len(lines):
            width, after = sizes[first], first + 1
            if width >= SHORTEST_RUN:
                while after < len(lines) and sizes[after] == width:
                    after += 1
                # One digit more than full groups of four can't end a run.
                if after < len(lines) and sizes[after] < width and (width * (after - first) + sizes[after]) % 4 != 1:
                    after += 1
                alone = [] if after == first + 1 or width in WRAPPED_AT else lines[first:after]
                yield lines[first][0], lines[after - 1][1], alone
                yield from ((start, end, []) for start, end in alone if end - start >= SHORTEST_RUN)
            first = after


ESCAPES = (("%", URL_ESCAPES, _from_url), ("\\u", UNICODE_ESCAPES, _from_unicode))


def _from_base64(run: str) -> bytes:
    digits = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4))
    except binascii.Error:
        return b""


def _opener(data: bytes):
    """What decompresses ``data`` that begins like gzip, zlib or bzip2; else None."""
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0):
        return zlib.decompressobj(wbits=47)  # gzip and zlib headers
    return bz2.BZ2Decompressor() if data[:3] == b"BZh" else None


def _decompressed(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """What all joined members in ``blocks`` hold; data that can't be opened stays as it is."""
    opener, rest = None, b""
    reads = (block[at : at + READ] for block in blocks for at in range(0, len(block), READ))
    for data in reads:
        data, more = rest + data, False
        rest = b""
        while data or more:
            if opener is None and len(data) < 3:  # a header may go on in the next block
                rest = data
                break
            opener = opener or _opener(data)
            try:
                opened = opener.decompress(data, PART) if opener else None
            except (zlib.error, OSError, EOFError):
                opened = None
            if opened is None:
                yield data
                yield from reads
                return
            yield opened
            if opener.eof:
                data, opener, more = opener.unused_data, None, False
            else:
                data, more = getattr(opener, "unconsumed_tail", b""), len(opened) == PART
    yield rest


def _in_parts(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """The same bytes in blocks of at least ``PART``, but for the last."""
    held, size = [], 0
    for block in blocks:
        held.append(block)
        size += len(block)
        if size >= PART:
            yield b"".join(held)
            held, size = [], 0
    if size:
        yield b"".join(held)


def _opened(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """What ``blocks`` hold below all layers of compression; data that opens to itself stays as it is."""
    above: set[int] = set()
    while True:
        blocks = _in_parts(blocks)
        first = list(islice(blocks, 2))
        blocks = chain(first, blocks) if len(first) > 1 else iter(first)
        if not first or _opener(first[0]) is None or hash(first[0]) in above:
            return blocks
        above.add(hash(first[0]))
        blocks = _decompressed(blocks)


class _Below:
    """``kinds`` of credentials in all layers below a base64 run.

    ``unopened`` counts cuts through text of more than ``PART`` without a
    break, where compressed data below further escapes may stay closed.
    """

    def __init__(self, run: str):
        self.kinds: set[int] = set()
        self.unopened = 0
        seen: set[int] = set()
        # The topmost layer is searched to its end, with all below it, before the next one goes on.
        layers: list[str | Iterator] = [self._texts(iter([_from_base64(run)]))]
        while layers and len(self.kinds) < len(KINDS):
            layer = layers.pop()
            if not isinstance(layer, str):
                if (part := next(layer, None)) is not None:
                    layers += [layer, part]
            elif (key := hash(layer)) not in seen:
                seen.add(key)
                self._find(layer)
                for mark, escapes, decode in ESCAPES:
                    if mark in layer and escapes.search(layer):
                        layers.append(escapes.sub(lambda m, decode=decode: decode(m.group()), layer))
                layers += [self._texts(iter([_from_base64(layer[i:j])])) for i, j, _ in _runs(layer)]

    def _find(self, text: str) -> None:
        self.kinds.update(kind for _, kind, _ in find(text))

    def _texts(self, blocks: Iterator[bytes]) -> Iterator[str | Iterator]:
        """The text in ``blocks``, in parts; base64 runs that are longer than a part come as layers of their own."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        blocks, text = _opened(blocks), ""

        def long_run() -> Iterator[bytes]:
            nonlocal text
            digits = before = ""
            while text:
                end = IN_RUN.match(text).end()
                self._find(before + text[:end])
                digits += "".join(text[:end].split())
                whole = len(digits) // 4 * 4
                yield _from_base64(digits[:whole])
                digits, before = digits[whole:], text[:end][-OVERLAP:]
                text = text[end:] or decoder.decode(next(blocks, b""))
                if end == 0 or not IN_RUN.match(text).end():
                    break
            text = before + text
            yield _from_base64(digits)

        for block in blocks:
            text += decoder.decode(block)
            if len(block) < PART:  # the last one
                continue
            if found := LAST_BREAK.match(text):
                yield text[: found.end()]
                text = text[found.end() :]
            if len(text) > PART:
                start, end, _ = max(_runs(text), key=lambda run: run[1] - run[0], default=(0, 0, []))
                if end - start > PART // 2 and IN_RUN.fullmatch(text, end):
                    yield text[: start + OVERLAP]
                    text = text[start:]
                    yield self._texts(run := long_run())
                    for _ in run:
                        pass
                else:
                    self.unopened += 1
                    yield text
                    text = text[-OVERLAP:]
        yield text + decoder.decode(b"", True)


def scan(text: str) -> tuple[set[tuple[int, int, int]], int]:
    """Credentials in all layers below ``text``, and the number of cuts behind which data may stay closed."""
    found: set[tuple[int, int, int]] = set()
    runs: set[tuple[str, Span, tuple[str, ...]]] = set()  # base64 with its place and lines
    worklist: list[tuple[str, Places]] = [(text, None)]
    seen = {hash(text)}
    while worklist:
        layer, places = worklist.pop()
        if layer is not text:
            for start, kind, end in find(layer):
                start, end = _place(places, start, end)
                found.add((start, kind, end))
        for start, end, lines in _runs(layer):
            runs.add((layer[start:end], _place(places, start, end), tuple(layer[i:j] for i, j in lines)))
        for mark, escapes, decode in ESCAPES:
            if mark in layer and escapes.search(layer):
                inner = _unescaped(layer, escapes, decode, places)
                if (key := hash(inner[0])) not in seen:
                    seen.add(key)
                    worklist.append(inner)
    below = {run: _Below(run) for run in {run for run, _, _ in runs}}
    for run, (start, end), lines in runs:
        kinds = below[run].kinds.difference(*(below[line].kinds for line in lines if line in below))
        found.update((start, kind, end) for kind in kinds)
    return found, sum(below[run].unopened for run, _, lines in runs if not lines)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


LONG, STRING = T.LongType(), T.StringType()
REPORT = T.StructType(
    [T.StructField(f"n_{kind}", LONG) for kind in KINDS]
    + [T.StructField("base_spans", STRING), T.StructField("spans", STRING)]
    + [T.StructField("n_decoded", LONG), T.StructField("n_unopened", LONG)]
)


@F.pandas_udf(REPORT)
def secret_report(texts: pd.Series) -> pd.DataFrame:
    """Counts and spans of the credentials in each text; null counts as empty.

    ``base_spans`` and the three counts are those of the text as it stands,
    ``spans`` adds what the layers below show (``n_decoded`` of them), as
    ``kind:start:end`` in code points, end exclusive, by start, then kind.
    """
    rows = []
    for text in texts:
        text = text or ""
        base = sorted(find(text))
        hidden, unopened = scan(text)
        counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
        spans = sorted(hidden.union(base))
        rows.append((*counts, _joined(base), _joined(spans), len(spans) - len(base), unopened))
    return pd.DataFrame(rows, columns=REPORT.names)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document, in plain sight and below encodings."""
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", secret_report("text").alias("r")).select(
        "doc_id",
        "r.n_assign",
        "r.n_access",
        "r.n_hex",
        F.sha2("r.base_spans", 256).alias("base_sha256"),
        "r.spans",
        "r.n_decoded",
        "r.n_unopened",
    )
