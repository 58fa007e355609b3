"""Removes line runs that occurred earlier in the corpus.

Every document is a sequence of line names.  Its suffixes are named by prefix doubling: two
suffixes agree on their first 2k lines if they agree on k lines and, k lines later, again
on k.  Suffixes of one name form an interval of the suffix array with a longest common
prefix of at least that many lines, and a run of any length is named by the two intervals
that its first and its last lines belong to.  Of equal runs the first in the corpus stays.

A run counts, whatever its length, if one of its lines holds a letter.  It is therefore made
up of such lines and of stretches from one of them over lines without letters beside it;
later copies of those parts go, and where they overlap or touch they join into maximal
runs.  All steps are joins, windows and aggregates over narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adrank.llm.batches import join_results, keep

DOC = ["id", "body"]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``id, body, line, name, letter``: lines with a letter whose text occurs more than once,
    and all lines without one.  ``name`` identifies the text; blank lines are alike."""
    value = F.when(F.col("value").rlike(r"\S"), F.col("value")).otherwise(F.lit(""))
    rows = keep(docs.select(*DOC, F.posexplode(F.split("text", "\n")).alias("line", "value")).select(
        *DOC, "line", F.xxhash64(value, F.length(value)).alias("name"), F.col("value").rlike(r"\p{L}").alias("letter")), "lines")
    # Written first, so that the join's hot partitions are plain rows that Spark can split.
    again = keep(rows.where("letter").groupBy("name").agg(F.count("*").alias("times")).where("times > 1").select("name"), "repeated")
    return rows.where("letter").join(again, "name").select(rows.columns).unionByName(rows.where("not letter"))


def beside_letters(lines: DataFrame) -> DataFrame:
    """Adds ``left`` and ``right``, the nearest lines with a letter that no other line parts
    from this one, and ``island``, the same for lines without a gap between them."""
    order = Window.partitionBy(*DOC).orderBy("line")
    once = lines.withColumn("copy", F.lag("line").over(order).eqNullSafe(F.col("line"))).where("not copy").drop("copy")
    island = Window.partitionBy(*DOC, "island").orderBy("line")
    letter = F.when(F.col("letter"), F.col("line"))
    return (once.withColumn("island", F.col("line") - F.row_number().over(order))
            .withColumn("left", F.last(letter, True).over(island.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("right", F.first(letter, True).over(island.rowsBetween(0, Window.unboundedFollowing))))


def named_runs(lines: DataFrame) -> DataFrame:
    """``id, body, line, need, run``: each run of ``need`` lines from ``line`` on that leads from a
    line with a letter to a line beside it, or back, with a name for its lines' texts."""
    to_left, to_right = F.col("line") - F.col("left") + 1, F.col("right") - F.col("line") + 1
    longest = lines.agg(F.max(F.greatest(to_left, to_right))).first()[0] or 0
    island = Window.partitionBy(*DOC, "island").orderBy("line")
    so_far, from_here = island.rowsBetween(Window.unboundedPreceding, 0), island.rowsBetween(0, Window.unboundedFollowing)
    on_letter = lambda name: F.when(F.col("letter"), F.col(name))
    # "ahead" names the reach lines from here on, "back" those up to here.
    named, reach = lines.withColumn("ahead", F.col("name")).withColumn("left_run", F.lit(None).cast("long")).withColumn(
        "right_run", F.lit(None).cast("long")), 1
    while reach <= longest:
        named = named.withColumn("back", F.lag("ahead", reach - 1).over(island) if reach > 1 else F.col("ahead"))
        first, last = F.last(on_letter("ahead"), True).over(so_far), F.first(on_letter("back"), True).over(from_here)
        due = lambda length: length.between(reach, 2 * reach - 1)
        named = (named.withColumn("left_run", F.when(due(to_left), F.xxhash64(to_left, first, "back")).otherwise(F.col("left_run")))
                 .withColumn("right_run", F.when(due(to_right), F.xxhash64(to_right, "ahead", last)).otherwise(F.col("right_run")))
                 .withColumn("ahead", F.xxhash64("ahead", F.lead("ahead", reach).over(island))))
        reach *= 2
    runs = F.array(F.struct(F.col("left").alias("line"), to_left.alias("need"), F.col("left_run").alias("run")),
                   F.struct("line", to_right.alias("need"), F.when(~F.col("letter"), F.col("right_run")).alias("run")))
    return named.select(*DOC, F.inline(runs)).where("run is not null")


def earlier_runs(docs: DataFrame) -> DataFrame:
    """``id, body, line, need``: runs of ``need`` lines from ``line`` on that occurred
    earlier, in document order (by id, then text hash) and line order."""
    runs = keep(named_runs(keep(beside_letters(repeated_lines(docs)), "suffixes")), "runs")
    place = F.struct("id", "body", "line")
    first = keep(runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                 .where("times > 1").drop("times"), "first-runs")
    return runs.join(first, "run").where(place != F.col("first")).select(*DOC, "line", "need")


def maximal_runs(runs: DataFrame) -> DataFrame:
    """Join overlapping and touching runs of a document: ``id, body, start, end``."""
    order = Window.partitionBy(*DOC).orderBy("line")
    end = F.col("line") + F.col("need")
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("opens", F.coalesce(F.col("line") > reached, F.lit(True)).cast("int"))
            .withColumn("nth", F.sum("opens").over(order))
            .groupBy(*DOC, "nth").agg(F.min("line").alias("start"), F.max(end).alias("end")).drop("nth"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated line runs taken out of ``text``.

    ``n_lines`` and ``n_removed`` count the lines before and those taken out; existing
    columns of those names are replaced.  A run counts if one of its lines holds a letter, so
    blank lines, brackets or rules go only with their surroundings; blank lines are all
    alike, whatever white space they hold.  Documents are ordered by key (null first).  A null text stays null
    with 0 lines, an empty one has one empty line; of repeated rows, which are one
    document, each gets the same result; an empty table stays empty.
    """
    docs = docs.drop("n_lines", "n_removed")
    own = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    one_each = own.where("text is not null")
    gone = maximal_runs(earlier_runs(one_each).distinct()).groupBy(*DOC).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__runs"))
    all_lines = F.split(text, "\n")
    joined = join_results(docs, key, text, gone, "__runs").withColumn(
        "__lines", F.when(F.col("__runs").isNotNull(), all_lines))
    # What stays: the lines before each removed run, and those after the last one.
    kept = F.expr("""array_join(concat(
        flatten(transform(__runs, (r, i) -> slice(__lines, if(i = 0, 0, __runs[greatest(i - 1, 0)].end) + 1,
                                                 r.start - if(i = 0, 0, __runs[greatest(i - 1, 0)].end)))),
        slice(__lines, element_at(__runs, -1).end + 1, size(__lines))), '\n')""")
    removed = F.expr("aggregate(__runs, 0L, (n, r) -> n + r.end - r.start)")
    counted = F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"))) + 1
    return joined.select(
        *[F.when(F.col("__runs").isNull(), F.col(text)).otherwise(kept).alias(text) if c == text else F.col(f"`{c}`")
          for c in docs.columns],
        F.coalesce(counted, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"))
