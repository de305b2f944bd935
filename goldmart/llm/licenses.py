"""Licence statements in texts, found by ordered signature rules.

A text is reduced to its words with one blank between them. A rule's pattern is
tried only where its keyword occurs, so nearly all texts cost a few searches
for fixed strings. What the rules find may overlap: a find goes when it lies
within one of the same or a surer kind, and of equal finds the first rule's
stays. All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldmart.llm.license_rules import KINDS, PHRASES, all_rules

#: Anything that does not belong to a word: ASCII other than letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: How sure a find of each kind is.
CERTAINTY = {"text": 1.0, "version": 0.9, "name": 0.7}


def spaced_words(text: Column) -> Column:
    """The words of ``text`` in lower case, each with one blank before and after it."""
    return F.lower(F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), BREAKS, " "))


def _blanks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _rules() -> Column:
    """All rules as one constant: an array of keywords, each with its rules."""
    number, keyed = 0, []
    phrases = {phrase: [(label, "phrase", phrase)] for phrase, label in PHRASES.items()}
    for keyword, rules in [*phrases.items(), *all_rules().items()]:
        entries = []
        for label, kind, pattern in rules:
            rank = 0 if kind == "phrase" else KINDS.index(kind) + 1
            # Blanks around a find are not part of it, so they can also serve the next one.
            bounded = F.lit(f"(?<= )(?:{pattern})(?= )").alias("pattern")
            entries.append(F.struct(F.lit(number).alias("rule"), F.lit(rank).alias("rank"), F.lit(label).alias("label"), bounded))
            number += 1
        keyed.append(F.struct(F.lit(keyword).alias("keyword"), F.array(*entries).alias("rules")))
    return F.array(*keyed)


def _finds(words: Column) -> Column:
    """Every match of every rule: the blanks before it since the last match of that rule, and its own words."""

    def matches(rule: Column) -> Column:
        between, found = F.split(words, rule["pattern"], -1), F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        sized = F.zip_with(
            between, found, lambda gap, match: F.struct(_blanks(gap).alias("gap"), (_blanks(match) + 1).alias("size"))
        )
        numbered = F.transform(
            sized, lambda m, i: F.struct(rule["rule"].alias("rule"), rule["rank"].alias("rank"), rule["label"].alias("label"), i.alias("number"), m["gap"].alias("gap"), m["size"].alias("size"))
        )
        return F.filter(numbered, lambda m: m["size"].isNotNull())  # what follows the last match has no match of its own

    tried = F.flatten(F.transform(F.filter(_rules(), lambda k: F.contains(words, k["keyword"])), lambda k: k["rules"]))
    return F.flatten(F.transform(tried, matches))


def license_finds(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, phrases, finds)`` for each row of ``docs``, texts without any find included.

    Both lists hold ``(start, end, rank, label)`` by position, in words from 0
    with ``end`` behind the last. ``phrases`` are all places of the fixed
    phrases; ``finds`` are what the rules found and no other find covers, with
    rank 1 for the surest kind. A null text has no words. Rows that share an id
    stay apart.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), spaced_words(F.col(text_col)).alias("words"))
    found = words.select("row", "id", (_blanks(F.col("words")) - 1).cast("long").alias("n_words"), _finds(F.col("words")).alias("finds"))
    # Only these short rows are shuffled, once: all windows and the grouping are by row.
    found = found.select("row", "id", "n_words", F.explode_outer("finds").alias("find")).select("row", "id", "n_words", "find.*").repartition("row")
    of_rule = Window.partitionBy("row", "rule").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size") - 1).over(of_rule)
    placed = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))

    is_rule = F.col("rank") > 0
    before = Window.partitionBy("row").orderBy("start", F.col("end").desc(), "rank", "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(is_rule & (F.col("rank") <= rank), F.col("end"))).over(before) for rank in range(1, len(KINDS) + 1)]
    placed = placed.withColumn("reach", F.when(is_rule, F.get(F.array(*reach), F.col("rank") - 1)))
    is_kept = is_rule & (F.coalesce("reach", F.lit(-1)) < F.col("end"))
    place = F.struct("start", "end", "rank", "label")
    return (
        placed.groupBy("row", "id", "n_words")
        .agg(
            F.array_sort(F.collect_list(F.when(~is_rule, place))).alias("phrases"),
            F.array_sort(F.collect_list(F.when(is_kept, place))).alias("finds"),
        )
        .select(F.col("id").alias(id_col), "n_words", "phrases", "finds")
    )


def certainty(finds: Column) -> Column:
    """How sure the surest of ``finds`` is, 0 to 1; 0 without any."""
    best = F.array_min(F.transform(finds, lambda f: f["rank"]))
    return F.coalesce(F.get(F.array(*(F.lit(CERTAINTY[k]) for k in KINDS)), best - 1), F.lit(0.0))
