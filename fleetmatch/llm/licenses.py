"""Licences of files: notices in the texts, found by TF-IDF similarity to templates, else those of the nearest folder.

A template is compared with every passage of its own length, anywhere in a text. Words weigh by their rarity over all
texts. A word that no template holds weighs as much as the rarest one that does, so other wordings score lower.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmatch.llm.shingles import GROUP_BYTES, hashed_words, text_bytes
from fleetmatch.llm.storage import stored

# SPDX identifiers with wordings of their notices.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
LICENSE_FILE = r"(?i)^(un)?licen[sc]e([-._].*)?$|^copying([-._].*)?$"
SIMILARITY = 0.85
SALTS = 16

# Words are runs of ASCII letters, digits and all other letters, so that comment marks and punctuation fall away.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Templates:
    """Template vectors over the words that they hold; the last slot stands for all other words."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in templates]
        words, at = hashed_words(*text_bytes(pa.array([text for _, text in templates], pa.string())), _GAPS)
        self.words = np.unique(words)
        self.lengths = np.diff(at)
        self.counts = np.zeros((len(templates), len(self.words) + 1))
        np.add.at(self.counts, (np.repeat(np.arange(len(templates)), self.lengths), self.slots(words)), 1)

    def slots(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words))

    def weigh(self, texts: int, holding: np.ndarray) -> None:
        """Sets the weights of words from the number of texts and, for each word, of the texts that hold it."""
        self.weights = np.log((1 + texts) / (1 + holding)) + 1
        self.weights[-1] = self.weights[:-1].max()
        vectors = self.counts * self.weights
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def closest(self, slots: np.ndarray, at: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """For each text its best similarity (0 below least) and the template, the first of equals."""
        best, which = np.zeros(len(at) - 1), np.zeros(len(at) - 1, np.int64)
        rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
        squares = _running(self.weights[slots] ** 2)
        for template, length in enumerate(self.lengths.tolist()):
            product = _running((self.weights * self.vectors[template])[slots])
            # A text shorter than the template is one passage.
            first = np.union1d(np.flatnonzero(rows[length - 1 :] == rows[: max(0, len(rows) - length + 1)]), at[:-1][np.diff(at) > 0])
            end = np.minimum(first + length, at[rows[first] + 1])
            # Repeated words only lengthen a passage's vector, so this bounds the similarity from above.
            bound = (product[end] - product[first]) ** 2 >= (least - 1e-6) ** 2 * (squares[end] - squares[first])
            for i, j in zip(first[bound].tolist(), end[bound].tolist(), strict=True):
                score = self._similarity(slots[i:j], template)
                if score >= least and score > best[rows[i]] + 1e-9:
                    best[rows[i]], which[rows[i]] = score, template
        return best, which

    def _similarity(self, passage: np.ndarray, template: int) -> float:
        counts = np.bincount(passage, minlength=len(self.weights))
        others, counts[-1] = counts[-1], 0
        length = np.sqrt(np.sum((counts * self.weights) ** 2) + others * self.weights[-1] ** 2)
        return float(min(1.0, (counts * self.weights) @ self.vectors[template] / length))


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1), np.cumsum(values)])


def _groups(texts: pa.Array, templates: Templates) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of the words and the first word of each text, for runs of texts of bounded size."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES)) - 1)
        words, at = hashed_words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], _GAPS)
        yield templates.slots(words), at
        row = stop


def _weigh_by_texts(files: DataFrame, templates: Templates) -> None:
    """Counts over all texts in how many each template word occurs."""
    size = len(templates.words) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, texts = np.zeros(size, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for slots, at in _groups(batch.column(0), templates):
                pairs = np.unique(np.repeat(np.arange(len(at) - 1), np.diff(at)) * size + slots)
                holding += np.bincount(pairs % size, minlength=size)
        holding[-1] = texts
        yield pa.record_batch({"slot": np.arange(size), "n": holding})

    counts = files.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    holding = np.zeros(size)
    for slot, n in counts.collect():
        holding[slot] = n
    templates.weigh(int(holding[-1]), holding)


def find_notices(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = SIMILARITY) -> DataFrame:
    """The licence whose notice each text holds: doc_id, path, license (null if none) and similarity (0 if none)."""
    known = Templates(templates)
    _weigh_by_texts(files, known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, names = [], []
            for slots, at in _groups(batch.column("text"), known):
                best, which = known.closest(slots, at, least)
                scores += best.tolist()
                names += [known.names[t] if s else None for s, t in zip(best.tolist(), which.tolist(), strict=True)]
            columns = [batch.column("doc_id"), batch.column("path"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch(columns, names=["doc_id", "path", "license", "similarity"])

    rows = files.select(F.col("doc_id").cast("long"), "path", "text")
    return rows.mapInArrow(scan, "doc_id long, path string, license string, similarity double")


def _with_parents(folder: Column) -> Column:
    """A folder and all folders above it, nearest first; the last is the root, ''."""
    parts = F.split(folder, "/")
    return F.transform(F.sequence(F.size(parts), F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def _looked_up(rows: DataFrame, table: DataFrame, key: str, spread: str, how: str) -> DataFrame:
    """Joins rows to a table with one row for each key; the rows of a frequent key are spread over SALTS tasks."""
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)))
    table = table.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return rows.join(table, [key, "salt"], how).drop("salt")


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = SIMILARITY) -> DataFrame:
    """Finds the licence of every file, from a notice in its text or from the nearest folder with a licence file.

    files: columns doc_id (integer), path (folders separated by '/') and text; others are ignored.
    Returns a row per input row: doc_id, path, licenses (sorted SPDX identifiers, empty if unknown), origin ('notice',
    'folder' or null), license_folder (where an inherited licence stands, '' for the root) and similarity (of the
    notice in the file itself, else 0).

    A file's own notice comes first. A folder with several licence files passes on all their licences. If none of its
    licence files has a known notice, its files have an unknown licence: no identifiers, with that folder as the origin;
    those of folders further up do not apply to them. A null text counts as empty; a file without a path neither passes on nor
    inherits; repeated rows stay; an empty table gives an empty result.
    """
    found = stored(find_notices(files, templates, least), "notices")
    found = found.withColumn("folder", F.regexp_replace("path", "/?[^/]*$", ""))
    name = F.substring_index("path", "/", -1)
    passed_on = found.where(name.rlike(LICENSE_FILE) & F.col("folder").isNotNull()).groupBy(F.col("folder").alias("license_folder"))
    passed_on = passed_on.agg(F.array_sort(F.collect_set("license")).alias("inherited"))

    folders = found.where("license is null and folder is not null").select("folder").distinct()
    steps = folders.select("folder", F.posexplode(_with_parents(F.col("folder"))).alias("steps", "license_folder"))
    nearest = _looked_up(steps, passed_on, "license_folder", "folder", "inner").groupBy("folder")
    nearest = nearest.agg(F.min_by(F.struct("license_folder", "inherited"), "steps").alias("nearest"))

    own = F.col("license").isNotNull()
    inherits = ~own & F.col("nearest").isNotNull()
    return _looked_up(found, nearest, "folder", "doc_id", "left").select(
        "doc_id",
        "path",
        F.when(own, F.array("license")).when(inherits, F.col("nearest.inherited")).otherwise(F.array().cast("array<string>")).alias("licenses"),
        F.when(own, "notice").when(inherits, "folder").alias("origin"),
        F.when(inherits, F.col("nearest.license_folder")).alias("license_folder"),
        "similarity",
    )
