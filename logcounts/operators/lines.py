"""What repeats in log lines: the templates behind them, and words that keep company."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcounts.functions.text import decode_utf8
from logcounts.operators.joins import broadcast_if_small
from logcounts.session import stored

VARIABLE = "<*>"


def line_words(value_col: str = "msg_value") -> Column:
    """For each line of a value, cut at U+000A, its words, cut at runs of U+0020.
    Lines without words are left out."""
    lines = F.transform(F.split(decode_utf8(value_col), "\n", -1),
                        lambda line: F.filter(F.split(line, " ", -1), lambda word: word != ""))
    return F.filter(lines, lambda words: F.size(words) > 0)


def templates(lines: DataFrame, least: int = 10, share: float = 0.1) -> DataFrame:
    """The template of each line, with how many lines have it: ``topic``, ``template``,
    ``lines``, ``first_seen`` and ``last_seen``.

    ``lines`` has ``topic``, ``words`` and ``appended_ts``. Templates grow word by word
    from the left. Of the lines of a topic with as many words and the same template so
    far, those words stay that at least ``least`` of the lines and at least ``share`` of
    them have next; others become ``<*>``.

    Equal lines are counted first and go on as one row. For each position one aggregation
    counts the next words, which gives the figures of all longer templates, and one pass
    hands the lines on with what is left of them. At most ``1 / share`` words stay after
    a template, so templates are few and are sent to the lines, not the lines to them. A template
    is done early when fewer than ``least`` lines share it (the rest varies), or when all
    that share it are equal (the rest stays); its lines are then read no more.
    """
    def figures(distinct_lines: Column) -> list[Column]:
        return [F.sum("lines").alias("lines"), distinct_lines.alias("distinct_lines"), F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"), F.min("line").alias("line")]

    every = lines.groupBy("topic", "words").agg(
        F.count(F.lit(1)).alias("lines"), F.min("appended_ts").alias("first_seen"),
        F.max("appended_ts").alias("last_seen"))
    every = stored(every.withColumn("line", F.monotonically_increasing_id()), "distinct-lines")
    goes_on = (F.col("left") > 0) & (F.col("lines") >= least) & (F.col("distinct_lines") > 1)

    def numbered(found: DataFrame) -> DataFrame:
        return stored(found.withColumns({"node": F.monotonically_increasing_id(), "open": goes_on}), "template-nodes")

    nodes = numbered(every.groupBy("topic", F.size("words").alias("left")).agg(*figures(F.count(F.lit(1))))
                     .withColumn("template", F.array().cast("array<string>")))
    roots = broadcast_if_small(nodes.where("open").select(F.col("topic").alias("of topic"), "left", "node"))
    open_lines = every.join(roots, F.col("topic").eqNullSafe(F.col("of topic")) & (F.size("words") == F.col("left"))).select(
        "node", F.col("words").alias("rest"), "lines", "first_seen", "last_seen", "line")
    done = [nodes.where("NOT open")]
    while not nodes.where("open").isEmpty():
        parents = broadcast_if_small(nodes.where("open").select(
            F.col("node").alias("parent"), "topic", "left", "template", F.col("lines").alias("in_node")))
        word = F.get("rest", F.lit(0))
        counts = open_lines.groupBy(F.col("node").alias("parent"), word.alias("word")).agg(*figures(F.count(F.lit(1))))
        stays = (F.col("lines") >= least) & (F.col("lines") >= F.lit(share) * F.col("in_node"))
        # A word "<*>" that stays reads like a variable part, and leads to the same template.
        counts = counts.join(parents.select("parent", "in_node"), "parent").withColumn(
            "word", F.when(stays, F.col("word")).otherwise(F.lit(VARIABLE)))
        longer = counts.groupBy("parent", "word").agg(*figures(F.sum("distinct_lines"))).join(parents.drop("in_node"), "parent")
        nodes = numbered(longer.withColumns({"template": F.concat("template", F.array("word")), "left": F.col("left") - 1}))
        done.append(nodes.where("NOT open"))
        place = F.struct("node", "open")
        known = broadcast_if_small(nodes.select("parent", "word", place.alias("known")))
        other = broadcast_if_small(nodes.where(F.col("word") == VARIABLE).select("parent", place.alias("other")))
        going = (open_lines.withColumnRenamed("node", "parent").withColumn("word", word)
                 .join(known, ["parent", "word"], "left").join(other, "parent", "left")
                 .withColumn("next", F.coalesce("known", "other")).where("next.open"))
        open_lines = stored(going.select("next.node", F.slice("rest", F.lit(2), F.size("rest")).alias("rest"), "lines",
                                         "first_seen", "last_seen", "line"), "open-lines")

    columns = ["topic", "template", "lines", "first_seen", "last_seen"]
    ended = reduce(DataFrame.unionAll, [part.select(*columns, "left", "line") for part in done])
    rest_stays = (F.col("left") > 0) & (F.col("lines") >= least)
    varied = ended.where(~rest_stays).withColumn("template", F.concat("template", F.array_repeat(F.lit(VARIABLE), F.col("left"))))
    alike = every.select("line", "words").join(broadcast_if_small(ended.where(rest_stays)), "line").withColumn(
        "template", F.concat("template", F.slice("words", F.size("template") + 1, F.col("left"))))
    return varied.select(columns).unionAll(alike.select(columns)).groupBy(
        "topic", F.array_join("template", " ").alias("template")).agg(
        F.sum("lines").alias("lines"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(F.lit(0.0))


def words_together(lines: DataFrame, least: int = 10, score: float = 10.83) -> DataFrame:
    """Pairs of words that share lines more often than independent words would:
    ``word_a``, ``word_b``, ``lines`` and ``score``, the log-likelihood ratio.

    ``lines`` has ``words``. A score of 10.83 is reached by chance once in a thousand
    pairs. Lines with the same set of words are counted once with their number, and
    words in fewer than ``least`` lines are gone before pairs are made, since none of their
    pairs can reach it.
    """
    sets = lines.groupBy(F.array_sort(F.array_distinct("words")).alias("words")).agg(F.count(F.lit(1)).alias("n"))
    sets = stored(sets.withColumn("line_id", F.monotonically_increasing_id()), "line-words")
    total = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = sets.select("line_id", "n", F.explode("words").alias("word"))
    frequent = stored(words.groupBy("word").agg(F.sum("n").alias("held")).where(F.col("held") >= least), "frequent-words")
    small = broadcast_if_small(frequent)

    kept = words.join(small.select("word"), "word").groupBy("line_id", "n").agg(
        F.array_sort(F.collect_list("word")).alias("words"))
    firsts = kept.select("n", "words", F.posexplode("words").alias("at", "word_a"))
    pairs = firsts.select("n", "word_a", F.explode(F.slice("words", F.col("at") + 2, F.size("words"))).alias("word_b"))
    pairs = pairs.groupBy("word_a", "word_b").agg(F.sum("n").alias("lines")).where(F.col("lines") >= least)
    for side in "ab":
        pairs = pairs.join(small.select(F.col("word").alias(f"word_{side}"), F.col("held").cast("double").alias(side)),
                           f"word_{side}")

    every, a, b, both = F.lit(float(total)), F.col("a"), F.col("b"), F.col("lines").cast("double")
    ratio = 2 * (_surprise(both, a * b / every) + _surprise(a - both, a * (every - b) / every)
                 + _surprise(b - both, (every - a) * b / every)
                 + _surprise(every - a - b + both, (every - a) * (every - b) / every))
    return (pairs.withColumn("score", ratio).where((both * every > a * b) & (F.col("score") >= score))
            .select("word_a", "word_b", "lines", "score"))
