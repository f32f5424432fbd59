"""Mixing sources to target weights: how often each document enters the mix.

A source whose target is 2.3 times its size gets two copies of every document and a third of some. Which ones is
settled by pivotal rounding: documents meet in pairs, and words move from one to the other, up or down by a fair
chance, until one of them has a whole copy or none. The source's words stay the same in every such step, and each
document's expected number of copies stays as it was.

Documents are dealt to blocks of bounded size by a hash, so a source of any size is worked on by many tasks. Each
block leaves one undecided document. These meet in blocks again, level by level, until one is left for each source;
it is rounded to the nearer side, so a source misses its target by half a document at most.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmatch.llm.storage import small_side, stored

MOST_COPIES = 3
BLOCK_DOCS = 500
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Copies of each document in a mix as large as all documents, shared among sources by weight.

    docs: columns doc_id, source and text; others are ignored. weights: a row for each source, with columns source and
    weight (positive). No source gives more than most_copies times its words; what it cannot give goes to the others
    by weight.
    Returns a row per input row: doc_id, source, size (words of the text), source_size, target (words that the mix
    should take from the source), copies and taken (size times copies).

    A null or blank text has no words and no copies. Documents without a source form one, and so do those without
    doc_id keep their rows. Repeated rows are rounded one by one. Sources without a weight are left out of the mix, with
    a target of 0. An empty table gives an empty result. Equal rows, weights and seeds give an equal mix, however the
    rows are partitioned.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Equal rows differ by their number only, so that any partitioning gives the same mix.
    sizes = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").count()
    sizes = stored(sizes, "document-sizes")
    targets = source_targets(sizes, weights, most_copies)
    rows = sizes.withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), "count"))).drop("count")
    rows = rows.join(small_side(targets), rows["source"].eqNullSafe(targets["name"])).drop("name")

    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(share + 1e-12)).withColumn("part", F.greatest(share - F.col("whole"), F.lit(0.0)))
    open_ = (F.col("size") > 0) & (F.col("part") > 1e-12)
    document = F.struct("doc_id", "repeat", "size", (F.col("size") * F.col("part")).alias("words"))
    undecided = rows.where(open_).select("source", "docs", document.alias("document"))

    settled = [rows.where(~open_).select("source", "doc_id", "size", F.lit(0).alias("extra"))]
    largest, level = targets.agg(F.max("docs")).first()[0] or 0, 0
    while largest > 0:
        blocks, level = math.ceil(largest / BLOCK_DOCS), level + 1
        undecided = stored(_round_in_blocks(undecided, level, seed), "rounded-copies")
        settled.append(undecided.select("source", F.inline("done")).select("source", "doc_id", "size", "extra"))
        undecided = undecided.select("source", "docs", F.col("rest").alias("document"))
        largest = blocks if blocks > 1 else 0
    nearest = F.round(F.col("document.words") / F.col("document.size")).cast("int")
    settled.append(undecided.select("source", "document.doc_id", "document.size", nearest.alias("extra")))

    known = small_side(targets.select("name", "source_size", "target"))
    out = reduce(DataFrame.unionByName, settled)
    out = out.join(known, out["source"].eqNullSafe(known["name"]))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    copies = F.when(F.col("size") > 0, whole + F.col("extra")).otherwise(0).cast("long")
    out = out.withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))
    return out.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def source_targets(sizes: DataFrame, weights: DataFrame, most_copies: int) -> DataFrame:
    """Words to take from each source: name, source_size, docs and target.

    All words are shared by weight. A share above most_copies times the source's size is cut to that, and the excess is
    shared among the others again, until no share is above.
    """
    n = F.col("count")
    sources = sizes.groupBy(F.col("source").alias("name")).agg(F.sum(F.col("size") * n).alias("source_size"), F.sum(n).alias("docs"))
    weights = weights.select(F.col("source").alias("weighted"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(weights, sources["name"].eqNullSafe(weights["weighted"]), "left").drop("weighted")
    sources = stored(sources.fillna(0.0, ["weight"]).withColumn("most", F.col("source_size") * float(most_copies)), "source-sizes")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, None
    while True:
        above = (F.col("weight") > 0) & (F.col("weight") * per_weight >= F.col("most"))
        state = sources.agg(
            F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(above, 1)),
        ).first()
        if state[2] == full or state[1] <= 0:
            break
        per_weight, full = (total - state[0]) / state[1], state[2]
    share = F.when(F.col("weight") * per_weight >= F.col("most"), F.col("most")).otherwise(F.col("weight") * per_weight)
    return stored(sources.select("name", "source_size", "docs", F.when(F.col("weight") > 0, share).otherwise(0.0).alias("target")), "targets")


def cyclic_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Gives the sources, in code-point order and null last, the weights of the cycle in turn.

    One task numbers the sources, of which each is one short row.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def _round_in_blocks(undecided: DataFrame, level: int, seed: int) -> DataFrame:
    """Settles all documents of each block but one: columns source, docs, done and rest."""
    blocks = F.ceil(F.col("docs") / float(BLOCK_DOCS**level))
    block = F.pmod(F.xxhash64("document.doc_id", "document.repeat", F.lit(seed), F.lit(level)), blocks)
    # Large documents go first, so that the one left over tends to be small.
    first = F.struct((-F.col("document.size")).alias("order"), F.xxhash64("document.doc_id", "document.repeat", F.lit(seed)).alias("tie"), "document")
    groups = undecided.groupBy("source", "docs", block.alias("block")).agg(F.sort_array(F.collect_list(first)).alias("all"))
    done = "array<struct<doc_id:{},size:bigint,extra:int>>".format(undecided.schema["document"].dataType["doc_id"].dataType.simpleString())
    start = F.struct(F.element_at("all", 1)["document"].alias("rest"), F.array().cast(done).alias("done"))
    settled = F.aggregate(F.slice("all", 2, F.size("all")), start, lambda state, row: _meet(state, row["document"], level, seed))
    return groups.select("source", "docs", settled.alias("settled")).select("source", "docs", "settled.rest", "settled.done")


def _let(value: Column, body) -> Column:
    """Names a value inside an expression, so that it is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _meet(state: Column, new: Column, level: int, seed: int) -> Column:
    """One pair: moves words between the document left over so far and a new one until one of them is settled."""
    old = state["rest"]
    up = F.least(old["size"] - old["words"], new["words"])
    down = F.least(old["words"], new["size"] - new["words"])
    # Between 0 and 1; the odds make up for unequal steps.
    chance = F.pmod(F.xxhash64(old["doc_id"], old["repeat"], new["doc_id"], new["repeat"], F.lit(seed), F.lit(level)), F.lit(1 << 52)) / float(1 << 52)

    def settle(step: Column) -> Column:
        rises, both = step["rises"], old["words"] + new["words"]
        # Rising ends with the old document whole or the new one empty, falling with the old one empty or the new one whole.
        old_ends = F.when(rises, old["size"] - old["words"] <= new["words"]).otherwise(old["words"] <= new["size"] - new["words"])
        extra = F.when(rises == old_ends, 1).otherwise(0)

        def result(end: Column) -> Column:
            gone, kept = F.when(end["old_ends"], old).otherwise(new), F.when(end["old_ends"], new).otherwise(old)
            words = F.greatest(F.lit(0.0), both - gone["size"] * end["extra"])
            rest = F.struct(kept["doc_id"].alias("doc_id"), kept["repeat"].alias("repeat"), kept["size"].alias("size"), words.alias("words"))
            one = F.struct(gone["doc_id"].alias("doc_id"), gone["size"].alias("size"), end["extra"].alias("extra"))
            return F.struct(rest.alias("rest"), F.concat(state["done"], F.array(one)).alias("done"))

        return _let(F.struct(old_ends.alias("old_ends"), extra.alias("extra")), result)

    return _let(F.struct((chance * (up + down) < down).alias("rises")), settle)
