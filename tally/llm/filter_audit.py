"""What quality filters do to a corpus together: every order of applying them, step by step.

Each document is reduced to the combination of filters that it fails.  All orders and steps follow
from the number of documents per combination, so texts are read once, however many orders there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails a filter on its own, by filter.

    ``A``: under 200 words; ``B``: fewer than half of its words are distinct; ``C``: over 3% of its
    characters are capitals A-Z; ``D``: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(docs: DataFrame, text: Column) -> DataFrame:
    """``doc_id`` of every row whose text a row with a smaller ``doc_id`` has as well.

    Only texts whose hash occurs more than once are compared.  Each is matched with the first row of
    the same text, so a text in a third of all rows costs no more than others, and adaptive execution
    can split its rows over tasks.
    """
    rows = docs.select("doc_id", F.xxhash64(text).alias("hash"), text.alias("text"))
    repeated = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    copies = stored(rows.join(stored(repeated, "repeated"), "hash", "left_semi"), "copies")
    firsts = stored(copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first")), "firsts")
    same = (copies["hash"] == firsts["hash"]) & (copies["text"] == firsts["text"])
    return copies.join(firsts, same & (firsts["first"] < copies["doc_id"]), "left_semi").select("doc_id")


def combinations(docs: DataFrame, labels: DataFrame, part_col: str) -> tuple[DataFrame, str]:
    """``part, failed, n, good, toxic``: documents per combination of failed filters; the filters' letters.

    Bit ``i`` of ``failed`` stands for the ``i``-th letter.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    letters = "".join(failures) + "E"
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())]
    judged = docs.select(
        "doc_id", F.coalesce(part_col, F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("failed")
    )
    copies = later_copies(docs, text).select("doc_id", F.lit(1 << len(failures)).alias("failed"))
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    rows = judged.unionByName(copies, allowMissingColumns=True).unionByName(marks, allowMissingColumns=True)
    each = rows.groupBy("doc_id").agg(
        F.max("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("toxic").alias("toxic")
    )
    counted = each.where("part is not null").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    return counted, letters


def audit(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """What each filter removes from each part of ``docs``, in every order and at every step.

    ``docs`` has ``doc_id, text`` and ``part_col``, ``labels`` has ``doc_id, quality, toxic``.  The
    filters are those of :func:`text_failures` and ``E``, which a text fails if a row with a smaller
    ``doc_id`` has the same.  Returns one row per ``part``, ``filter_order`` and ``step``, whose filter
    is the letter at that place:

    * ``kept``: documents left after the step, ``removed``: those that it removes,
    * ``redundant``: those failing its filter that an earlier step removed,
    * ``unique_fails``: those failing no other filter,
    * ``good_lost``, ``toxic_lost``: removed documents labelled as good, or as toxic,
    * ``shapley``: what its filter removes, summed over all orders.

    A null text counts as empty and a null part as the empty string.  Rows with one ``doc_id``, or
    with none, count as one document that fails what any of them fails; an empty table gives no row.
    """
    counted, letters = combinations(docs, labels, part_col)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = stored(counted, "combinations").withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    reached = F.col("failed").bitwiseAND(F.col("before")) == 0
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0

    def mask(part: str) -> Column:
        """The bits of the letters in a part of ``filter_order``."""
        bits = [F.when(F.contains(F.expr(part), F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(letters)]
        return sum(bits[1:], bits[0])

    before, own = mask("substring(filter_order, 1, step - 1)"), mask("substring(filter_order, step, 1)")
    steps = steps.withColumns({"before": before, "own": own})

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    found = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(reached & ~fails).alias("kept"),
        total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost"),
    )
    found = stored(found, "steps")
    shapley = found.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return found.join(shapley, ["part", "own"]).drop("own")
