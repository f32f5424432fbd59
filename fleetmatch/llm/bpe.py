"""Byte-pair encoding with word ends, by guessing tokens and checking the guess.

For each different word, the longest known token is taken again and again. Such a guess is the true encoding exactly
if every two neighbouring tokens, put together and encoded, come out as the same two tokens. These pair checks repeat
across words, so all pairs of a batch are looked up at once. Only words with a bad pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECE_CHARS = 1 << 20
BATCH_BYTES = 4 << 20
MOST_KNOWN = 200_000
SHORT_WORD = 64
# Beyond these, libraries differ in the Unicode version that tells letters from other characters.
COMMON = [chr(c) for a, b in ((0, 0x1B), (0x20, 0x7E), (0xA0, 0x24F), (0x2010, 0x2027), (0x20AC, 0x20AC)) for c in range(a, b + 1)]
UNCOMMON = re.compile(f"[^{re.escape(''.join(COMMON))}]")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """A tokenizer read from the JSON of a lower-casing word-level BPE model."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): n for n, (a, b) in enumerate(merges)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.added).items()}
        self.longest = max(map(len, self.ids))
        rule = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        lower = sorted(set("".join(COMMON).lower()))
        for kind in "LN":
            rule = rule.replace(f"\\p{{{kind}}}", "".join(c for c in lower if unicodedata.category(c)[0] == kind))
        self.split = re.compile(rule)
        self.special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.letters = _byte_letters()
        self.bytes = {c: b for b, c in enumerate(self.letters)}
        self.rules = Tokenizer.from_str(source)
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Joins the neighbouring symbols of the lowest rank, leftmost first, until none can be joined."""
        if len(symbols) <= SHORT_WORD:
            return self._merged_short(symbols)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue = [(self.ranks[p], k, p) for k, p in enumerate(zip(symbols, symbols[1:], strict=False)) if p in self.ranks]
        heapq.heapify(queue)
        symbols = [*symbols, ""]
        while queue:
            _, k, (a, b) = heapq.heappop(queue)
            n = after[k]
            if symbols[k] != a or n >= len(after) or symbols[n] != b:
                continue
            symbols[k], symbols[n] = a + b, ""
            after[k] = after[n]
            if after[k] < len(after):
                before[after[k]] = k
            for x, y in ((before[k], k), (k, after[k])):
                if x >= 0 and y < len(after) and (p := (symbols[x], symbols[y])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[p], x, p))
        return [s for s in symbols if s]

    def _merged_short(self, symbols: list[str]) -> list[str]:
        """The same without a queue, which few symbols do not need."""
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(p, none) for p in zip(symbols, symbols[1:], strict=False)]
        while ranks and (least := min(ranks)) < none:
            k = ranks.index(least)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((symbols[k - 1], symbols[k]), none)
            if k < len(ranks):
                ranks[k] = rank((symbols[k], symbols[k + 1]), none)
        return symbols

    def _symbols(self, text: str) -> list[str]:
        if text.endswith(self.end) and len(text) > len(self.end):
            body = text[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(text)

    def _guess(self, letters: str) -> list[int]:
        """The longest token at each place; only the last one carries the word end."""
        found, at, size = [], 0, len(letters)
        while at < size:
            if size - at <= self.longest and (last := self.ids.get(letters[at:] + self.end)) is not None:
                found.append(last)
                break
            for stop in range(min(size - 1, at + self.longest), at, -1):
                if (token := self.ids.get(letters[at:stop])) is not None:
                    found.append(token)
                    at = stop
                    break
        return found

    def learn(self, words: list[str]) -> None:
        """Encodes new words and remembers their ids as packed little-endian 32-bit numbers."""
        spelt = ["".join([self.letters[b] for b in w.encode()]) for w in words]
        guesses = [self._guess(s) for s in spelt]
        ends = np.cumsum([len(g) for g in guesses])
        flat = np.concatenate([np.array(g, np.int64) for g in guesses])
        codes, places = np.unique(flat[:-1] << 32 | flat[1:], return_inverse=True)
        inner = np.ones(len(flat) - 1, bool)
        inner[ends[:-1] - 1] = False
        used = np.zeros(len(codes), bool)
        used[places[inner]] = True
        fine = np.ones(len(codes), bool)
        for k in np.flatnonzero(used).tolist():
            code = int(codes[k])
            if (good := self.pairs.get(code)) is None:
                pair = [self.tokens[code >> 32], self.tokens[code & 0xFFFFFFFF]]
                good = self.pairs[code] = self.merged(self._symbols("".join(pair))) == pair
            fine[k] = good
        bad = np.flatnonzero(inner & ~fine[places])
        for k in np.unique(np.searchsorted(ends, bad, side="right")).tolist():
            guesses[k] = [self.ids[s] for s in self.merged(self._symbols(spelt[k] + self.end))]
        for word, guess in zip(words, guesses, strict=True):
            self.words[word] = np.array(guess, "<u4").tobytes()

    def _words(self, text: str) -> list[str]:
        """The normalised words of a text, by the tokenizer's own rules if it holds uncommon characters."""
        if not UNCOMMON.search(text):
            return self.split.findall(unicodedata.normalize("NFC", text).lower())
        spelt = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))
        return [bytes([self.bytes[c] for c in word]).decode() for word, _ in spelt]

    def _pieces(self, text: str) -> Iterator[str]:
        """Cuts a long text before ASCII words, where no character is composed with the one before."""
        at = 0
        while len(text) - at > PIECE_CHARS and (cut := re.compile(r"[ \n](?=[0-9A-Za-z])").search(text, at + PIECE_CHARS)):
            yield text[at : cut.end()]
            at = cut.end()
        yield text[at:]

    def encode(self, texts: Iterator[str]) -> Iterator[bytes]:
        """The ids of each text as packed little-endian 32-bit numbers."""
        group, size = [], 0
        for text in texts:
            group.append([])
            for piece in self._pieces(text):
                parts = self.special.split(piece) if self.special else [piece]
                group[-1] += [part if k % 2 else self._words(part) for k, part in enumerate(parts)]
                size += len(piece)
                if size > PIECE_CHARS:
                    self._encode_parts(group)
                    yield from map(b"".join, group[:-1])
                    group, size = group[-1:], 0
        self._encode_parts(group)
        yield from map(b"".join, group)

    def _encode_parts(self, group: list[list]) -> None:
        """Replaces each list of words, and each added token, by its packed ids."""
        words = set().union(*(part for parts in group for part in parts if isinstance(part, list)))
        for known in (self.words, self.pairs):
            if len(known) > MOST_KNOWN:
                known.clear()
        if new := [w for w in words if w not in self.words]:
            self.learn(new)
        for parts in group:
            for k, part in enumerate(parts):
                if isinstance(part, list):
                    parts[k] = b"".join([self.words[w] for w in part])
                elif isinstance(part, str):
                    parts[k] = np.array([self.added[part]], "<u4").tobytes()

    def forget(self) -> None:
        self.words.clear()
        self.pairs.clear()

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, added ones included."""
        return " ".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


_LOADED: dict[int, WordBpe] = {}


def _loaded(source: str) -> WordBpe:
    """One tokenizer for each Python worker. Tasks forget the words they met, as later stages need the memory."""
    key = hash(source)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(source)
    return _LOADED[key]


def _mapped(rows: DataFrame, column: str, new: str, kind: str, source: str, work) -> DataFrame:
    rows = rows.drop(new)
    shared = rows.sparkSession.sparkContext.broadcast(source)
    target = pa.binary() if kind == "binary" else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(shared.value)
        try:
            for batch in batches:
                at, size, made = 0, 0, []
                for k, value in enumerate(work(tokenizer, batch.column(column))):
                    made.append(value)
                    size += len(value or "")
                    if size >= BATCH_BYTES or k == batch.num_rows - 1:
                        part = batch.slice(at, len(made)).drop_columns([column])
                        yield part.append_column(new, pa.array(made, target))
                        at, size, made = k + 1, 0, []
        finally:
            tokenizer.forget()
            pa.default_memory_pool().release_unused()

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != column]
    return rows.mapInArrow(run, ", ".join([*fields, f"{new} {kind}"]))


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Replaces the column text by ids: the token ids, packed as little-endian unsigned 32-bit integers.

    tokenizer_json is the content of the tokenizer's file. A null text counts as empty and has no ids. A column
    that is already named ids is replaced; other columns and repeated rows stay as they are. An empty table stays empty.
    """
    texts = lambda tokenizer, column: tokenizer.encode(x.as_py() or "" for x in column)
    return _mapped(docs, "text", "ids", "binary", tokenizer_json, texts)


def decode_ids(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    """Replaces the column ids, as packed by encode_texts, by the text of its tokens; null stays null.

    A column that is already named text is replaced.
    """
    texts = lambda tokenizer, column: (None if not x.is_valid else tokenizer.decode(x.as_py()) for x in column)
    return _mapped(rows, "ids", "text", "string", tokenizer_json, texts)


def n_tokens(ids: str = "ids"):
    return (F.octet_length(ids) / 4).cast("long")
