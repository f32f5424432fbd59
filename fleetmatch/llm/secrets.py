"""Secrets in texts, also where they are wrapped in URL, Unicode, base64 or compressed layers.

Each text is scanned as it is. Whatever in it can be unwrapped becomes a further layer, which is scanned and unwrapped
in turn until nothing new appears. Every character of a layer knows which part of the original text it came from, so
all findings are reported as places in the original.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
# A run that fails the length is used up whole, so asking for the length at once finds the same matches.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# A line that goes on in words is prose.
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]++={0,2}+)(?![ \t]+\S)")
# Encoders break lines after 60 characters or more.
WRAPPED_AT = 60
UNPACKED_BYTES = 32 << 20
# So many ordinary characters in a row make binary data worth a look; no secret is shorter.
READABLE = re.compile(rb"[\x20-\x7E]{12}")
BATCH_ROWS = 500


@dataclass
class Layer:
    """A text and, for each of its characters, the part of the original it came from; none for the original."""

    text: str
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def place(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.low is None else (int(self.low[start:end].min()), int(self.high[start:end].max()))

    def places(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        if self.low is None:
            return np.arange(start, end), np.arange(start + 1, end + 1)
        return self.low[start:end], self.high[start:end]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the secrets that stand in a text as it is, without overlaps within a kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with each match decoded in place, or None if nothing could be decoded."""
    texts, lows, highs, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        new = decode(m[0])
        if new is not None:
            for start, end, text in ((at, m.start(), None), (*m.span(), new)):
                low, high = layer.places(start, end) if text is None else (np.full(len(text), b) for b in layer.place(start, end))
                texts.append(layer.text[start:end] if text is None else text)
                lows.append(low)
                highs.append(high)
            at = m.end()
    if not at:
        return None
    low, high = layer.places(at, len(layer.text))
    return Layer("".join([*texts, layer.text[at:]]), np.concatenate([*lows, low]), np.concatenate([*highs, high]))


def _percent(run: str) -> str:
    data = bytes.fromhex(run.replace("%", ""))
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")


def _escapes(run: str) -> str:
    units = bytes.fromhex(run.replace("\\u", ""))
    return units.decode("utf-16-be", "replace")


def _lines(text: str, span: tuple[int, int]) -> Iterator[tuple[int, int]]:
    """Places of a base64 run and of the lines that carry it on; one that is shorter than the line before is the last."""
    size = 0
    while True:
        yield span
        if span[1] - span[0] < size or text[span[1] - 1] == "=":
            return
        size = span[1] - span[0]
        line = NEXT_LINE.match(text, span[1])
        if line is None:
            return
        span = line.span(1)


def _decoded(run: str) -> bytes:
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)


def _by_line(text: str, spans: Iterable[tuple[int, int]]) -> Iterator[tuple[tuple[int, int], bytes]]:
    """The lines of a base64 run with the bytes that each completes."""
    rest = ""
    for start, end in spans:
        run = rest + text[start:end].rstrip("=")
        whole = len(run) - len(run) % 4
        yield (start, end), _decoded(run[:whole])
        rest = run[whole:]


def unpacked(parts: Iterable[bytes], most: int) -> bytes | None:
    """The content of gzip, zlib or bzip2 data; None if it is none of these. Raises OverflowError beyond most bytes.

    Takes no more parts of the data than its content needs.
    """
    reader, out = None, []
    for data in parts:
        if reader is None:
            if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and (data[0] << 8 | data[1]) % 31 == 0):
                reader = zlib.decompressobj(wbits=47)
            elif data[:3] == b"BZh":
                reader = bz2.BZ2Decompressor()
            else:
                return None
        try:
            out.append(reader.decompress(data, most + 1))
        except (zlib.error, OSError):
            break
        most -= len(out[-1])
        if most < 0:
            raise OverflowError
        if reader.eof:
            break
    return b"".join(out) or None


def _printable(text: str) -> bool:
    return all(c.isprintable() or c in "\t\r\n" for c in text)


def _readable(data: bytes) -> tuple[str, str] | None:
    """The text in some data and its encoding; None if nothing in it can be read.

    Data that is not clean UTF-8 may be UTF-16, an older encoding, or hold text among other bytes.
    """
    try:
        if _printable(text := data.decode()):
            return text, "utf-8"
    except UnicodeDecodeError:
        pass
    for zeros, encoding in ((data[1::2], "utf-16-le"), (data[::2], "utf-16-be")):
        if zeros and 2 * zeros.count(0) > len(zeros):
            return data[: len(data) // 2 * 2].decode(encoding, "replace"), encoding
    return (data.decode("latin-1"), "latin-1") if READABLE.search(data) else None


def _text_lines(text: str, span: tuple[int, int]) -> list[tuple[int, int]]:
    """The lines from a base64 run on that hold one text together. Short lines are values of their own."""
    found, reader = [], codecs.getincrementaldecoder("utf-8")()
    for (start, end), data in _by_line(text, _lines(text, span)):
        try:
            if not _printable(reader.decode(data)):
                break
        except UnicodeDecodeError:
            break
        found.append((start, end))
        if end - start < WRAPPED_AT:
            break
    return found


def _encoded(layer: Layer, spans: list[tuple[int, int]]) -> Layer | None:
    """The text that base64 lines hold, each character with its own place."""
    found = _readable(_decoded("".join(layer.text[start:end] for start, end in spans)))
    if not found or not found[0]:
        return None
    text, encoding = found
    low, high = map(np.concatenate, zip(*(layer.places(*span) for span in spans), strict=True))
    sizes = [1] * len(text) if encoding == "latin-1" else [len(c.encode(encoding, "replace")) for c in text]
    ends = np.cumsum(sizes)
    first, last = (np.minimum(x, len(low) - 1) for x in ((ends - sizes) * 8 // 6, (ends * 8 - 1) // 6))
    return Layer(text, low[first], high[last])


def _packed(layer: Layer) -> Iterator[Layer | tuple[int, int]]:
    """Layers held in base64 runs, also over several lines.

    A bare place stands for data that unpacks to more than UNPACKED_BYTES, all its layers of packing taken together.
    """
    text, joined, used = layer.text, 0, 0
    for m in BASE64.finditer(text):
        if m.start() < used:
            continue
        # What stands before the data, such as the path of a URL, may shift it against the start of the run.
        for shift in range(4):
            yield _encoded(layer, [(m.start() + shift, m.end())])
        if m.start() >= joined and m.end() - m.start() >= WRAPPED_AT and len(lines := _text_lines(text, m.span())) > 1:
            joined = lines[-1][1]
            yield _encoded(layer, lines)

        taken, left = [], UNPACKED_BYTES
        parts = (taken.append(span) or data for span, data in _by_line(text, _lines(text, m.span())))
        try:
            while (data := unpacked(parts, left)) is not None:
                used = taken[-1][1]
                left -= len(data)
                inner = _readable(data)
                if inner and inner[0]:
                    yield Layer(inner[0], *(np.full(len(inner[0]), b) for b in layer.place(m.start(), used)))
                parts = [data]
        except OverflowError:
            *_, (_, used) = _lines(text, m.span())
            yield layer.place(m.start(), used)


def secret_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The secrets that stand in the text as it is, and all secrets, unwrapped ones included.

    Both lists go by start, then kind, then end. A place whose data unpacks to too much to be read is of kind opaque.
    """
    order = lambda span: (span[1], (*KINDS, "opaque").index(span[0]), span[2])
    plain = sorted(plain_spans(text), key=order)
    # A text may be wrapped at several places, so a layer is known by its place too.
    found, seen, work = set(plain), {(text, 0, len(text))}, [Layer(text)]
    while work:
        layer = work.pop()
        if layer.low is not None:
            found |= {(kind, *layer.place(start, end)) for kind, start, end in plain_spans(layer.text)}
        new = [_replaced(layer, PERCENT, _percent)] if "%" in layer.text else []
        new += [_replaced(layer, ESCAPE, _escapes)] if "\\u" in layer.text else []
        for inner in (*new, *_packed(layer)):
            if isinstance(inner, tuple):
                found.add(("opaque", *inner))
            elif inner is not None and (key := (inner.text, int(inner.low[0]), int(inner.high[-1]))) not in seen:
                seen.add(key)
                work.append(inner)
    return plain, sorted(found, key=order)


SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Adds plain_secrets and secrets to the rows: arrays of kind, start and end, in code points, end exclusive.

    docs needs a column text; a null text has no secrets. All other columns and repeated rows stay as they are, except
    that columns already named plain_secrets or secrets are replaced. Kinds are assign (a value given to a name such
    as password), access (an access key id), hex (a long hexadecimal string) and opaque (packed data too large to
    unpack).
    """
    docs = docs.drop("plain_secrets", "secrets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                found = [secret_spans(t.as_py() or "") for t in batch.column("text")]
                for k, name in enumerate(("plain_secrets", "secrets")):
                    spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row[k]] for row in found]
                    batch = batch.append_column(name, pa.array(spans, _SPANS))
                yield batch

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*fields, f"plain_secrets {SPANS}", f"secrets {SPANS}"]))


def listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str = "text", spans: str = "secrets", mask: str = "[secret]") -> Column:
    """The text with every secret replaced by a mask; overlapping secrets are replaced together."""
    step = lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(
        F.struct(
            F.concat(
                done["out"],
                F.when(s["start"] >= done["at"], F.concat(F.substring(text, done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int")), F.lit(mask))).otherwise(""),
            ).alias("out"),
            s["end"].alias("at"),
        )
    )
    begin = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(F.col(text))
