"""Removal of repeated lines: exact copies and lines a few edits away from an earlier line.

A line of ``n`` characters may differ from an earlier one by ``sqrt(n / spread)``
edits, so a longer line may differ in more places. The similarity join follows
the pigeonhole rule for strings within ``t`` edits: of ``t + 1`` segments at least
one survives unchanged. The first half of the segments is counted from the start
of the line and the second half from its end. Some intact segment then has no more
edits on its outer side than there are segments there, which bounds how far it can
have moved. The segments of the shorter line are looked up by length class, number
and content at just those places of the longer one. What is looked up of a wide segment
starts at a space near its beginning, so most of those places share one look-up.

Most lines of a large group of similar lines are near the earliest of them. They are
compared with that one first, and only lines it doesn't settle meet the others.
Pairs whose letter counts differ by more than the edits could change are left out.
Every other pair is verified by a banded edit distance. Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.operators.components import materialize
from changelens.operators.scratch import temporary_tables

#: Shorter lines are removed only as exact copies: a few edits make another heading or closing word of them.
MIN_CHARS = 32
#: A line of n characters may have sqrt(n / SPREAD) edits: 2 at 32 characters, 5 at 100, 10 at 400.
SPREAD = 4


def _lines(documents: DataFrame) -> DataFrame:
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("n", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("h", F.xxhash64("line"))


def _edits(size: Column, spread: int) -> Column:
    return F.floor(F.sqrt(size / spread)).cast("int")


def _part(text: str, start: Column, length: Column) -> Column:
    """Substring that doesn't count its way through a long text if each of its characters is one byte."""
    one_byte = F.octet_length(text) == F.col("size")
    return F.when(one_byte, F.substring(F.col(text).cast("binary"), start, length).cast("string")).otherwise(
        F.substring(text, start, length))


#: Segments are looked up in rounds by how far they can have moved, so that only one round's keys are on disk.
ROUNDS = ((0, 2), (3, None))


def _segments(cut: DataFrame, moves: tuple[int, int | None], moved: bool) -> DataFrame:
    """``id, key`` of the lines' segments in their length class; with ``moved``, at all places they can have moved to.

    Only segments that can have moved by as many places as ``moves`` says (from, to). The key of a wide segment
    starts at its first space, if one of its first ``slack`` + 1 characters is one, and is ``slack`` characters shorter.
    """
    k, width, place = F.col("k"), F.col("width"), F.col("place")
    left = k * 2 <= F.col("edits")
    reach = F.when(left, k).otherwise(F.col("edits") - k)
    start = F.when(left, k * width).otherwise(F.col("size") - (F.col("edits") - k + 1) * width)
    wanted = reach >= moves[0] if moves[1] is None else reach.between(*moves)
    each = cut.select("*", F.explode(F.sequence(F.lit(0), "edits")).alias("k")).where(wanted)
    # Cut from the segment's surroundings: finding a place in a long line takes longer.
    around = each.withColumn("reach", reach if moved else F.lit(0)).select(
        "id", "edits", "k", "width", "reach", F.greatest(F.lit(0), F.floor((width - 12) / 2)).cast("int").alias("slack"),
        _part("line", start - F.col("reach") + 1, width + F.col("reach") * 2).alias("around"))
    places = around.select("*", F.explode(F.sequence(F.lit(1), F.col("reach") * 2 + 1)).alias("place"))

    def space(place: Column) -> Column:
        return F.call_function("locate", F.lit(" "), "around", place)

    # A place whose first space is also that of the place before it would give the same key again.
    new = places.where(~space(place - 1).between(place, place + F.col("slack") - 1))
    word = F.when(space(place).between(place, place + F.col("slack")), space(place)).otherwise(place)
    return new.select("id", F.xxhash64("edits", "k", F.substring("around", word, width - F.col("slack"))).alias("key"))


#: Characters that are counted, eight for each number of ``_letters``.
LETTERS = ("etaoinsh", "rdlcumwf", "gypbvk .")
#: Bits for a count modulo 16, one of which changes from each count to the next.
_COUNT_BITS = [(1 << n) - 1 if n <= 8 else 256 - (1 << n - 8) for n in range(16)]


def _letters(line: str) -> Column:
    """Numbers that differ in at most as many bits as the counts of some characters of two lines differ."""
    def bits(character: str) -> Column:
        count = F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit(character), F.lit("")))
        return F.get(F.array(*[F.lit(b).cast("long") for b in _COUNT_BITS]), count % 16)

    return F.struct(*[reduce(Column.bitwiseOR, [F.shiftleft(bits(c), 8 * i) for i, c in enumerate(group)]).alias(f"l{n}")
                      for n, group in enumerate(LETTERS)])


def _close(spread: int) -> Column:
    """Whether size and letters of two lines allow them to be within the edits of the shorter one.

    An edit changes at most two counts by one, and only one if it changes the size.
    """
    edits, gap = _edits(F.least("size", "other_size"), spread), F.abs(F.col("size") - F.col("other_size"))
    differ = sum(F.bit_count(F.col(f"letters.l{n}").bitwiseXOR(F.col(f"other_letters.l{n}"))) for n in range(len(LETTERS)))
    return (gap <= edits) & (differ <= edits * 2 - gap)


def _near(pairs: DataFrame, texts: DataFrame, spread: int) -> DataFrame:
    """Ids of the pairs (id, other) whose lines are within the edits of the shorter one."""
    both = pairs.distinct().join(texts.select("id", "line"), "id").join(
        texts.select(F.col("id").alias("other"), F.col("line").alias("other_line")), "other")
    edits = _edits(F.least(F.length("line"), F.length("other_line")), spread)
    return both.where(F.call_function("levenshtein", "line", "other_line", edits) >= 0).select("id").distinct()


def late_lines(texts: DataFrame, save: Callable[[DataFrame], DataFrame], spread: int = SPREAD) -> DataFrame:
    """Ids of the lines that are a few edits away from a line that occurs earlier.

    ``texts`` has each different line once: id, line, its size in characters and first, its earliest place.
    ``save`` writes intermediate tables, which the result still reads.
    """
    # A length class holds the lines with equally many edits; the shorter line may be in the class below.
    most = _edits(F.col("size"), spread)
    classes = F.when(F.col("size") - most + 1 < most * most * spread, F.array(most, most - 1)).otherwise(F.array(most))
    shortest = F.greatest(F.col("edits") * F.col("edits") * spread, F.lit(MIN_CHARS))
    cut = texts.select("id", "line", "size", F.explode(classes).alias("edits")).withColumn(
        "width", F.floor(shortest / (F.col("edits") + 1)).cast("int"))
    long_found, short_found = [], []
    for moves in ROUNDS:
        owned = save(_segments(cut.where(F.col("edits") == most), moves, False))
        owners = owned.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b"))
        found = save(_segments(cut, moves, True).join(owners.hint("shuffle_hash"), "key").where("id != a or id != b").select(
            "key", "id").distinct())
        long_found.append(found)
        short_found.append(save(owned.join(found.select("key").distinct(), "key", "left_semi")))
    # Most lines share no segment with another, so their texts needn't be shuffled with the pairs.
    found = reduce(DataFrame.unionByName, long_found + short_found).select("id").distinct()
    texts = save(texts.select("id", "first", "size", "line").join(found, "id", "left_semi").withColumn("letters", _letters("line")))
    places = texts.drop("line")
    longer = save(reduce(DataFrame.unionByName, long_found).join(places, "id"))
    shorter = save(reduce(DataFrame.unionByName, short_found).join(places, "id"))

    members = longer.unionByName(shorter)
    close = _close(spread)
    earliest = members.groupBy("key").agg(F.min(F.struct("first", "id", "size", "letters")).alias("e"))
    heads = earliest.select(
        "key", F.col("e.id").alias("other"), F.col("e.size").alias("other_size"), F.col("e.letters").alias("other_letters"))
    settled = save(_near(members.join(heads, "key").where("id != other").where(close).select("id", "other"), texts, spread))

    def against(later: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select("key", F.col("id").alias("other"), F.col("first").alias("earlier"),
                               F.col("size").alias("other_size"), F.col("letters").alias("other_letters"))
        return later.join(settled, "id", "left_anti").join(others, "key").where("earlier < first").where(close).select("id", "other")

    rest = save(_near(against(longer, shorter).unionByName(against(shorter, longer)), texts, spread))
    return settled.unionByName(rest)


def repeated_lines(documents: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Numbers of the lines to remove, per document that has any: doc_id, removed (sorted array, from 0).

    The earliest copy of a line stays, by doc_id and line number. A line goes if it equals an
    earlier one or if, both having at least 32 characters, it is at most sqrt(n / spread) edits away
    from a line that occurs earlier, where n is the length of the shorter of the two. Blank lines stay.
    Rows with the same doc_id count as one document; a null id comes first.
    """
    lines = _lines(documents)
    place = F.struct("doc_id", "n")
    with temporary_tables(documents.sparkSession) as save:
        firsts = save(lines.groupBy("h").agg(
            F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"),
            F.first(F.when(F.length("line") >= MIN_CHARS, F.col("line"))).alias("line"))
            .withColumns({"id": F.monotonically_increasing_id(), "size": F.length("line")}))
        late = late_lines(firsts.where(F.col("line").isNotNull()).select("id", "first", "line", "size"), save, spread).withColumn("late", F.lit(True))
        marked = firsts.select("id", "h", "first", "copies").join(late, "id", "left").where("copies > 1 or late")
        gone = lines.select("doc_id", "n", "h").join(marked, "h").where(F.col("late").isNotNull() | (place != F.col("first")))
        return materialize(gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("n")).alias("removed")))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of their texts; other columns stay as they are.

    A document left with nothing but white space is dropped; one that had no text before stays.
    """
    marks = repeated_lines(documents).select(F.col("doc_id").alias("_id"), F.col("removed").alias("_removed"))
    kept = F.filter(F.split("text", "\n"), lambda _, n: ~F.array_contains("_removed", n))
    joined = documents.join(marks, documents["doc_id"].eqNullSafe(marks["_id"]), "left")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("text", text).where(
        F.col("_removed").isNull() | F.col("text").rlike(r"\S")).select(*documents.columns)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the corpus: its number of lines, how many of them repeat earlier lines, and which."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marks = repeated_lines(documents).withColumnRenamed("doc_id", "id")
    counts = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return counts.join(marks, counts["doc_id"].eqNullSafe(marks["id"]), "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
