"""Document fingerprints by winnowing.

Every run of ``words`` successive words is hashed, and of every ``window``
successive hashes the smallest is kept, the rightmost of equal ones. A character
of a script without blanks counts as a word. Two texts that share a passage of ``words + window - 1`` words therefore share at least
one kept hash, and its position says where. All steps are SQL expressions over
arrays: hashes of longer runs and minima of longer windows are made from those
of half the length, so a step's cost grows with the logarithm of the length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A mark is one long: 36 bits of hash above 27 bits of position, counted down so that the smallest is the rightmost.
POSITION_BITS = 27
LAST = (1 << POSITION_BITS) - 1


def _over_runs(df: DataFrame, col: str, length: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each element of the array ``col`` by ``join`` over the ``length`` elements that begin there."""
    span = 1
    while span < length:
        step = min(span, length - span)
        later = F.slice(col, step + 1, F.size(col))
        df = df.withColumn(col, F.zip_with(col, later, join))
        span += step
    # Runs that would pass the end are left out; an array shorter than one run gives a single element.
    return df.withColumn(col, F.slice(col, 1, F.greatest(F.size(col) - (length - 1), F.lit(1))))


#: Scripts that are written without blanks between words: Thai to Tibetan, Myanmar, Khmer, Chinese and Japanese.
UNSPACED = r"\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF"
#: Where words end: at ASCII white space, after each unspaced character, and after the digits in encoded data.
WORD_END = rf"[\x20\x09-\x0D]+|(?<=[{UNSPACED}0-9])(?=[^\x20\x09-\x0D0-9])"


def winnow(df: DataFrame, text_col: str, out_col: str, words: int = 3, window: int = 4) -> DataFrame:
    """``df`` with ``out_col``, the marks of ``text_col``: array of longs in text order.

    Words end at white space, and where :data:`WORD_END` says so in texts
    without any. A null text counts as empty; a text of fewer than ``words``
    words has one mark. Positions repeat after 134 million words.
    """
    blanks = F.lit(" \t\n\x0b\x0c\r")
    tokens = F.split(F.btrim(F.coalesce(text_col, F.lit("")), blanks), WORD_END)
    df = df.withColumn(out_col, F.transform(tokens, lambda w: F.xxhash64(w)))
    df = _over_runs(df, out_col, words, lambda a, b: F.xxhash64(a, b))

    def mark(gram: Column, i: Column) -> Column:
        high = F.shiftleft(F.shiftrightunsigned(gram, POSITION_BITS + 1), POSITION_BITS)
        return high.bitwiseOR((F.lit(LAST) - i).bitwiseAND(F.lit(LAST)))

    df = df.withColumn(out_col, F.transform(out_col, mark))
    df = _over_runs(df, out_col, window, lambda a, b: F.least(a, b))
    return df.withColumn(out_col, F.array_distinct(out_col))


def mark_hashes(marks: Column) -> Column:
    """The distinct hashes among ``marks``."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, POSITION_BITS)))


def mark_positions(marks: Column) -> Column:
    """The number of the word at which each of ``marks`` begins, from 0."""
    return F.transform(marks, lambda m: F.lit(LAST) - m.bitwiseAND(F.lit(LAST)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two :func:`mark_hashes` arrays, 0 to 1."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def with_next(df: DataFrame, id_col: str, next_cols: dict[str, str]) -> DataFrame:
    """``df`` with columns of the row that follows in ``id_col`` order; the first row follows the last.

    ``next_cols`` maps new names to columns. The ids are cut into ranges, and
    the first row of each range is also sent to the range before it, so every
    row meets its successor in its own task and each row travels once. Rows
    without an id come first; rows with equal ids follow each other in an
    order drawn from their contents.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.select(F.percentile_approx(key, [i / parts for i in range(parts)], 100 * parts)).first()[0]
    bounds = F.array(*(F.lit(b).cast("long") for b in sorted({df.select(F.min(key)).first()[0], *cuts} if cuts else [])))
    own = F.size(F.filter(bounds, lambda b: b <= key)) - 1
    at_home = F.struct(own.alias("range"), F.lit(0).alias("guest"))
    # A guest stands behind the rows of the range before its own; the very first row also stands behind the last.
    as_guest = F.struct(
        F.when(own > 0, own - 1).otherwise(F.size(bounds) - 1).alias("range"), F.when(own > 0, 1).otherwise(2).alias("guest")
    )
    places = F.when(F.array_contains(bounds, key), F.array(at_home, as_guest)).otherwise(F.array(at_home))
    placed = df.withColumn("_key", key).withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", "_key", F.xxhash64(*next_cols.values()))
    following = placed.withColumns({name: F.lead(col).over(order) for name, col in next_cols.items()})
    return following.where("_place.guest = 0").drop("_key", "_place")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Marks of each text, of the text with its last quarter replaced by the start of the next one, and their likeness.

    Returns ``(id, n_chars, edited, marks, edited_marks, near_edited,
    near_next)``; it shows how far a fingerprint follows a partial rewrite and
    how far it stays apart from an unrelated text.
    """
    texts = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    both = with_next(winnow(texts, "text", "marks"), id_col, {"next_text": "text", "next_marks": "marks"})
    n_chars = F.char_length("text").cast("long")
    both = both.withColumn("n_chars", n_chars).withColumn("replaced", F.floor(F.col("n_chars") / 4).cast("int"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.col("replaced")).cast("int"))
    both = both.withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), F.col("replaced"))))
    both = winnow(both.drop("text", "next_text"), "edited", "edited_marks")
    hashes = {"_own": "marks", "_edited": "edited_marks", "_next": "next_marks"}
    both = both.withColumns({name: mark_hashes(F.col(col)) for name, col in hashes.items()})
    return both.select(
        id_col,
        "n_chars",
        "edited",
        "marks",
        "edited_marks",
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )
