"""Reply trees formatted as training conversations, one per chosen branch.

A formatted conversation is a run of turns, each written as

    <turn>role
    text</turn>

and a line feed. A text that itself holds <turn or </turn gets a backslash after the '<', and one more if it has
some there already, so every unescaped marker belongs to the template and the text can be restored exactly. Roles
have '%' and line feeds written as %25 and %0A, and the markers escaped in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmatch.llm.storage import stored

END = "</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def message_trees(conversations: DataFrame) -> DataFrame:
    """Conversations given as numbered turns, as trees with a single branch.

    conversations: conv_id, turn, role, text. Rows follow one another by turn; a null turn comes first, ties go by
    role and text, and a repeated row is a turn of its own. Rows without conv_id form one conversation.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return rows.select("tree_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every message on the way from each leaf up to its root: tree_id, leaf_id, message_id and its distance.

    Each self-join doubles the length of the jumps up the tree, so a chain of n messages takes log2(n) joins. Leaves
    below a cycle of parents have no root and are left out.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = stored(nodes.join(known, _same(nodes, known, "tree_id", "parent_id"), "left_semi"), "reply-jumps")
    parents = jumps.select("tree_id", F.col("parent_id").alias("message_id"))
    leaves = nodes.join(parents, _same(nodes, parents, "tree_id", "message_id"), "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("distance"))
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    length = 1
    while length <= largest and not jumps.isEmpty():
        step = jumps.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "parent_id")
        match = F.col("tree_id").eqNullSafe(F.col("t"))
        further = paths.join(step, match & (F.col("message_id") == F.col("m")))
        further = further.select("tree_id", "leaf_id", F.col("parent_id").alias("message_id"), (F.col("distance") + length).alias("distance"))
        # Stored, since each round reads all earlier ones: their plans would double in size every time.
        paths = paths.union(stored(further, "reply-paths"))
        jumps = stored(
            jumps.withColumnRenamed("parent_id", "via").join(step, match & (F.col("via") == F.col("m"))).select("tree_id", "message_id", "parent_id"),
            "reply-jumps",
        )
        length *= 2
    endless = jumps.select("tree_id", F.col("message_id").alias("leaf_id")).distinct()
    return paths.join(endless, _same(paths, endless, "tree_id", "leaf_id"), "left_anti")


def _same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    tree, *ids = names
    test = left[tree].eqNullSafe(right[tree])
    for name in ids:
        test &= left[name] == right[name]
    return test


def format_conversations(messages: DataFrame, branches: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """Formats the best branches of each reply tree, all of them if branches is None.

    messages: tree_id, message_id, parent_id, role, text, score; other columns are ignored. A message whose parent is
    null or absent is a root. Branches rank by the mean score of their messages (null counts as 0), ties by the
    smaller leaf id. Null texts and roles count as empty. Of rows that repeat an id within a tree, the smallest
    stays; rows without message_id are ignored.

    Returns tree_id, leaf_id, branch (rank from 1), formatted (the conversation), and loss_spans: where the texts of
    the role to learn from lie in it, as code points from 0, end exclusive.
    """
    fields = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    row = F.struct("parent_id", *fields, F.coalesce("score", F.lit(0.0)).alias("score"))
    messages = messages.where("message_id IS NOT NULL").groupBy("tree_id", "message_id").agg(F.min(row).alias("row"))
    messages = stored(messages.select("tree_id", "message_id", "row.*"), "messages")

    paths = root_to_leaf_paths(messages)
    scores = messages.select("tree_id", "message_id", "score")
    means = paths.join(scores, _same(paths, scores, "tree_id", "message_id"))
    means = means.groupBy(paths["tree_id"], "leaf_id").agg(F.avg("score").alias("score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    chosen = means.withColumn("branch", F.row_number().over(best))
    if branches is not None:
        chosen = chosen.where(F.col("branch") <= branches)
    paths = paths.join(chosen, _same(paths, chosen, "tree_id", "leaf_id")).select(paths["*"], "branch")

    role = F.replace(F.replace(F.col("role"), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit("<turn>"), escaped(role), F.lit("\n"))
    pieces = messages.select("tree_id", "message_id", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    turns = paths.join(pieces, _same(paths, pieces, "tree_id", "message_id"))
    turns = turns.select(paths["*"], "role", "head", "body")
    size = F.length("head") + F.length("body") + len(END)
    so_far = F.sum(size).over(Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("distance")))
    end = so_far - len(END)
    span = F.when(F.col("role") == learn_from, F.struct((end - F.length("body")).alias("start"), end.alias("end")))
    turns = turns.select("tree_id", "leaf_id", "branch", "distance", F.concat("head", "body", F.lit(END)).alias("piece"), span.alias("span"))
    whole = turns.groupBy("tree_id", "leaf_id", "branch").agg(F.sort_array(F.collect_list(F.struct(-F.col("distance"), "piece", "span"))).alias("t"))
    return whole.select(
        "tree_id",
        "leaf_id",
        "branch",
        F.array_join("t.piece", "").alias("formatted"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = unescaped(F.substring(head, F.lit(len("<turn>") + 1), F.length(head)))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        text = F.substring(piece, F.length(head) + 2, F.length(piece))
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_learned(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as an array in order."""
    return F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats numbered conversations and sums up what can be read back from each.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (the learned texts with nothing between), and formatted_chars. Digests are lower-case hex over UTF-8,
    lengths count code points.
    """
    formatted = format_conversations(message_trees(conversations))
    read = formatted.select(
        F.col("tree_id").alias("conv_id"),
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
