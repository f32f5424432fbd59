"""Finds benchmark items in documents, also with other numbers, names and units in them.

Both sides are turned into templates, in which typed placeholders stand for numbers, units and names. Windows of
WINDOW template words are joined by hash. Where enough windows of an item appear in a document, the values behind the
placeholders are compared: a re-parameterised item replaces equal values by equal values throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmatch.llm.storage import small_side, stored

WINDOW = 8
LEAST_LITERAL = 5
LEAST_SHARE = 0.5

# Placeholders: letters without case that ordinary text does not use as words of their own.
A_NUMBER, A_UNIT, A_NAME = SLOTS = "\u01c0\u01c1\u01c2"
NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
UNITS = "mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hrs hours minutes seconds days weeks years usd eur dollars euros cents percent mph kmh meters metres miles grams liters litres"


def template_words(text: Column) -> Column:
    """The lower-cased words of a text, with placeholders for numbers, units after numbers, and names.

    Any capitalised word counts as a name, wherever it stands: many sentences begin with one, and a word then has the
    same template in an item and in a document that quotes it. A word such as "The" keeps its value in both.
    """
    text = F.regexp_replace(text, r"(?<!\p{L})\p{Lu}\p{Ll}+(?!\p{L})", A_NAME)
    # The small form of a dotted capital I is two characters, which would split its word.
    text = F.regexp_replace(F.lower(F.translate(text, "\u0130", "I")), rf"{NUMBER} ?(?:{'|'.join(UNITS.split())})(?!\p{{L}})", f" {A_NUMBER} {A_UNIT} ")
    text = F.regexp_replace(text, NUMBER, f" {A_NUMBER} ")
    return F.array_remove(F.split(text, r"[^\p{L}]+"), "")


def plain_words(text: Column) -> Column:
    """The same words as they stand, so that places agree with those of template_words."""
    return F.regexp_extract_all(text, F.lit(rf"({NUMBER}|\p{{L}}+)"), 1)


def _windows(words: Column) -> Column:
    """Hashes of all runs of WINDOW words."""

    def hashes(w: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(w) - WINDOW + 1)
        return F.when(F.size(w) >= WINDOW, F.transform(places, lambda k: F.xxhash64(F.slice(w, k, WINDOW))))

    # As the element of an array, the words are computed once for a text; as a mere column, once for each window.
    return F.get(F.transform(F.array(words), hashes), 0)


def _merged(runs: Column) -> Column:
    """One place for each window of an item that the runs hold, the earlier run's if several do."""

    def add(done: Column, run: Column) -> Column:
        new = F.array_except(run["item_places"], F.transform(done, lambda p: p["item_place"]))
        return F.concat(done, F.transform(new, lambda k: F.struct(k.alias("item_place"), (k + run["shift"]).alias("place"))))

    return F.aggregate(runs, F.array().cast("array<struct<item_place:int,place:int>>"), add)


def _occurrences(runs: Column) -> Column:
    """The places at which a document may hold an item, from its runs by ascending shift.

    A run is what lies at one distance from the item's own places. It counts alone, with runs that a few words put in
    or left out have shifted, and in the first match of every window wherever that is.
    """

    def near(run: Column, at: Column) -> Column:
        around = F.slice(runs, F.greatest(at - WINDOW, F.lit(0)) + 1, 2 * WINDOW + 1)
        far = F.transform(around, lambda r: F.struct(F.abs(r["shift"] - run["shift"]).alias("far"), r["shift"].alias("shift"), r["item_places"].alias("item_places")))
        return _merged(F.array_sort(F.filter(far, lambda r: r["far"] <= WINDOW)))

    alone = F.transform(runs, lambda r: _merged(F.array(r)))
    return F.when(F.size(runs) == 1, alone).otherwise(F.concat(alone, F.transform(runs, near), F.array(_merged(runs))))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold at least LEAST_SHARE of a benchmark item's windows with consistent values.

    docs: doc_id, text. benchmark: item_id, text. Other columns are ignored. Rows without an id and null texts are
    never matched; rows that repeat a doc_id count as one document. Items with fewer than WINDOW words are too short
    to tell from chance and never match. One consistent occurrence in a document is enough. Of items with the same
    template, those found with their own values are returned, or else the smallest item_id that is consistent.

    Returns doc_id, item_id, share (of the item's windows) and changed (whether any number, name or unit differs).
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).where("doc_id IS NOT NULL")
    items = benchmark.where("item_id IS NOT NULL").select("item_id", template_words(F.col("text")).alias("words"), plain_words(F.col("text")).alias("values"))
    items = items.groupBy("words", "values").agg(F.min("item_id").alias("item_id"))
    own = F.transform("words", lambda w, k: F.when(w.isin(*SLOTS), F.struct(w.alias("kind"), F.get("values", k).alias("value"))))
    items = items.select("words", own.alias("own"), "item_id").groupBy("words", "own").agg(F.min("item_id").alias("item_id"))
    items = stored(items.withColumn("template", F.xxhash64("words")), "benchmark-items")
    templates = items.select("template", "words").distinct()
    windows = templates.select("template", "words", F.posexplode(_windows(F.col("words"))).alias("item_place", "hash"))
    literal = F.filter(F.slice("words", F.col("item_place") + 1, WINDOW), lambda w: ~w.isin(*SLOTS))
    windows = windows.where(F.size(literal) >= LEAST_LITERAL)
    windows = stored(windows.select("hash", "template", F.col("item_place").cast("int").alias("item_place")), "benchmark-windows")
    sizes = windows.groupBy("template").agg(F.count("*").alias("windows"))

    key = ["doc_id", "version", "template"]
    found = docs.select("doc_id", "version", template_words(F.col("text")).alias("words"))
    found = found.select("doc_id", "version", F.posexplode(_windows(F.col("words"))).alias("place", "hash")).join(small_side(windows), "hash")
    found = found.groupBy(*key, (F.col("place") - F.col("item_place")).alias("shift")).agg(F.collect_set("item_place").alias("item_places"))
    found = found.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("shift", "item_places"))).alias("runs"))
    found = found.join(sizes, "template").where(F.size(_merged(F.col("runs"))) / F.col("windows") >= LEAST_SHARE)
    found = stored(found, "benchmark-matches")

    texts = docs.join(small_side(found.select("doc_id", "version").distinct()), ["doc_id", "version"], "left_semi")
    texts = texts.select("doc_id", "version", plain_words(F.col("text")).alias("doc_values"))
    enough = F.filter(_occurrences(F.col("runs")), lambda places: F.size(places) / F.col("windows") >= LEAST_SHARE)
    found = found.withColumn("occurrences", enough).drop("runs").join(texts, ["doc_id", "version"]).join(templates, "template")

    def values(at: Column) -> Column:
        steps = F.filter(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: F.get("words", at["item_place"] + k).isin(*SLOTS))
        return F.transform(steps, lambda k: F.struct((at["item_place"] + k).alias("at"), F.get("doc_values", at["place"] + k).alias("now")))

    held = lambda places: F.struct((F.size(places) / F.col("windows")).alias("share"), F.array_distinct(F.flatten(F.transform(places, values))).alias("values"))
    found = found.select("doc_id", "template", F.explode(F.transform("occurrences", held)).alias("held")).select("doc_id", "template", "held.*").distinct()

    slots = found.join(items.select("template", "item_id", "own"), "template")
    slots = slots.withColumn("slots", F.array_distinct(F.transform("values", lambda v: F.struct(F.get("own", v["at"]).alias("was"), v["now"].alias("now")))))
    before = F.array_distinct(F.transform("slots", lambda s: s["was"]))
    changed = F.exists("slots", lambda s: ~s["was"]["value"].eqNullSafe(s["now"]))
    slots = slots.where(F.size(before) == F.size("slots")).groupBy("doc_id", "template", "item_id").agg(F.max("share").alias("share"), F.min(changed).alias("changed"))
    best = F.min(F.struct("changed", "item_id")).over(Window.partitionBy("doc_id", "template"))
    slots = slots.withColumn("best", best).where(~F.col("changed") | (F.col("best.changed") & (F.col("best.item_id") == F.col("item_id"))))
    return slots.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("changed").alias("changed"))
