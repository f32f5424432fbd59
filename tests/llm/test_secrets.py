import base64
import bz2
import gzip
import random
import re
import zlib
from urllib.parse import quote

from pyspark.sql import functions as F

from fleetmatch.llm import secrets

# All credentials below are made up for the tests.
KEY = "AKIA" + "Q7" * 8


def by_definition(text):
    kinds = {
        "assign": (r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = [(k, *m.span()) for k, (p, good) in kinds.items() for m in re.finditer(p, text) if good(m)]
    return sorted(found, key=lambda s: (s[1], list(kinds).index(s[0])))


def test_plain_secrets_by_definition():
    r = random.Random(2)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", "'", '"', "AKIA", "AKIAAKIA", "Q7Z9" * 3, "deadbeef", "0" * 9, "abc", "-", ".", "\n", "é", "ſecret", "%41", "\\u0041"]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=12))
        plain, every = secrets.secret_spans(text)
        assert plain == by_definition(text)
        assert set(plain) <= set(every)


def test_wrapped_secrets_map_to_the_original():
    inner = f"see {KEY} there"
    encoded = base64.b64encode(inner.encode()).decode()
    packed = base64.b64encode(gzip.compress(inner.encode())).decode()
    twice = base64.b64encode(quote(encoded, safe="").encode()).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in KEY)
    for wrapped in (encoded, packed, twice, escaped, quote(escaped), "".join(f"%{ord(c):02X}" for c in KEY)):
        text = f"é before {wrapped} after"
        plain, every = secrets.secret_spans(text)
        (start, end), = {s[1:] for s in every if s[0] == "access"}
        assert plain == [] and 9 <= start < end <= 9 + len(wrapped), wrapped
    assert secrets.secret_spans("%2525252541 %25 \\u005cu0041")[1] == []


def test_equal_wrapped_secrets_are_all_found():
    for inner in (f"see {KEY} there", "password=hunter22x"):
        for data in (inner.encode(), gzip.compress(inner.encode())):
            wrapped = base64.b64encode(data).decode()
            text = f"first: {wrapped}\nthen: {wrapped}\n{wrapped}\n"
            starts = [m.start() for m in re.finditer(re.escape(wrapped), text)]
            every = secrets.secret_spans(text)[1]
            assert len(every) == 3
            assert all(at <= start < end <= at + len(wrapped) for at, (_, start, end) in zip(starts, every, strict=True))


def test_packed_repeatedly_and_over_several_lines():
    r = random.Random(5)
    noise = " ".join(f"{r.getrandbits(40):x}é" for _ in range(60))
    inner = f"{noise} {KEY} {noise}".encode()
    for data in (gzip.compress(gzip.compress(inner)), bz2.compress(zlib.compress(gzip.compress(inner))), gzip.compress(inner), inner):
        for wrapped in (base64.b64encode(data).decode(), base64.encodebytes(data).decode().strip()):
            for end in ("\n", "\r\n  "):
                whole = wrapped.replace("\n", end)
                text = f"é before\n{whole}\nThanks\nand after"
                (_, start, stop), = secrets.secret_spans(text)[1]
                assert 9 <= start < stop <= 9 + len(whole)
    # A key at every place of a line, so that some are cut by the line's end.
    for at in range(80):
        text = base64.encodebytes(b" " * at + KEY.encode() + b" " * 90).decode()
        (_, start, stop), = secrets.secret_spans(text)[1]
        assert KEY in base64.b64decode(text[start // 77 * 77 : (stop // 77 + 1) * 77]).decode()


def test_too_large_to_unpack(monkeypatch):
    monkeypatch.setattr(secrets, "UNPACKED_BYTES", 1000)
    packed = base64.b64encode(gzip.compress(b"a" * 5000)).decode()
    assert secrets.secret_spans(packed)[1] == [("opaque", 0, len(packed))]
    twice = base64.b64encode(gzip.compress(gzip.compress(b"a" * 990))).decode()
    assert secrets.secret_spans(twice)[1] == [("opaque", 0, len(twice))]


def test_masking_and_odd_rows(spark):
    rows = [(1, f"a {KEY} b password=hunter22x.", 0), (2, None, 0), (3, "", 0), (3, "clean é", 0), (4, f"token={KEY}", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    found = secrets.find_secrets(df)
    assert sorted(found.select("doc_id", secrets.masked()).collect(), key=str) == sorted(
        [(1, "a [secret] b [secret]"), (2, None), (3, ""), (3, "clean é"), (4, "[secret]")], key=str
    )
    assert found.where(F.size("secrets") > 0).select(secrets.listed("secrets")).first()[0].startswith("access:2:22,assign:25:")
    assert secrets.find_secrets(df.limit(0)).collect() == []


def test_secrets_in_other_encodings_and_places():
    # Made-up credentials.
    key = "AKIA" + "Q7" * 9
    wrap = lambda data: base64.b64encode(data).decode()
    plain = f"export token = x; {key} and more"
    layers = [wrap(plain.encode("utf-16")), wrap(plain.encode("utf-16-be")), wrap(b"\x1b[31m\0" + plain.encode()), wrap(gzip.compress(("caf\xe9 " + plain).encode("latin-1")))]
    layers += ["".join(f"%{b:02X}" for b in ("\xe9" + plain).encode("latin-1"))]
    layers += [f"https://example.org/{'a' * k}/" + wrap(plain.encode()) for k in range(4)]
    for layer in layers:
        text = f"see {layer} there"
        spans = [s for s in secrets.secret_spans(text)[1] if s[0] == "access"]
        assert spans and all(4 <= start < end <= len(text) - 6 for _, start, end in spans), layer
    # Ordinary long words and hashes hold nothing.
    assert secrets.secret_spans("internationalisation/Donaudampfschifffahrt/0123456789ABCDEF0123456789ABCDEF") == ([], [])
