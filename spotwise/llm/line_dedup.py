"""Remove lines that repeat an earlier line, exactly or with one word edited.

Lines are compared as lower-case words parted by blanks. Two lines are near when one
word inserted, deleted or replaced turns one into the other. With at least five words
to a line, near lines share four fifths of their words or more. Shorter lines repeat
only lines with the same words.

Method: a deletion neighbourhood. Every way to leave out one word of a line gives a
hashed key; near lines share a key, so an equi-join finds them, and comparing the
words confirms the match. Three steps keep this linear in the corpus:

1. Equal lines collapse to their earliest occurrence in a partial aggregation.
2. One edit leaves the first or the last half of the longer line's words untouched, so
   only lines that share such a half with another line go on. Nothing is lost here.
3. The variants of a line come from running XORs over position-aware word hashes, in
   time linear in the line's length.

Groups are never expanded into pairs: each key carries only its earliest line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwise.llm.texts import cut_lineage, let, read_texts

MIN_WORDS = 5


def _trimmed(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(" \t\r")))


def _split(trimmed: Column) -> Column:
    return F.array_remove(F.split(trimmed, " "), "")


def _words(line: Column) -> Column:
    return _split(_trimmed(line))


def _half_keys(words: Column, count: Column) -> list[Column]:
    """Hashes of the first and last halves, for a partner of the same length or one
    word shorter and for a partner one word longer."""

    def pair(width: Column) -> list[Column]:
        return [
            F.hash(F.lit(side), width, F.slice(words, start, width))
            for side, start in (("head", F.lit(1)), ("tail", count - width + 1))
        ]

    own, longer = F.floor(count / 2).cast("int"), F.floor((count + 1) / 2).cast("int")
    return pair(own) + [F.when(longer != own, key) for key in pair(longer)]


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one inserted, deleted or replaced word."""
    longer = F.when(F.size(a) >= F.size(b), a).otherwise(b)
    shorter = F.when(F.size(a) >= F.size(b), b).otherwise(a)
    # The number of leading words the two share, then the rest must agree after the edit.
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    first = F.array_position(differs, True).cast("int")
    rest = F.slice(longer, first + 1, F.size(longer))
    same_length = rest == F.slice(shorter, first + 1, F.size(longer))
    one_longer = rest == F.slice(shorter, first, F.size(longer))
    return (first == 0) | F.when(F.size(a) == F.size(b), same_length).otherwise(
        (F.size(longer) - F.size(shorter) == 1) & one_longer
    )


def _near_earlier(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Keys of distinct lines that are one edit away from an earlier line."""
    halves = distinct.select("line_key", F.posexplode(F.array("half_1", "half_2", "half_3", "half_4")).alias("side", "half")).filter(
        F.col("half").isNotNull()
    )
    shared = halves.groupBy("half").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"))
    candidates = (
        halves.join(shared.filter("low < high").select("half"), "half")
        .groupBy("line_key")
        .agg(F.max(F.col("side") % 2 == 0).alias("head"), F.max(F.col("side") % 2 == 1).alias("tail"))
    )
    wanted = (
        distinct.join(candidates, "line_key")
        .groupBy(F.col("place.row_key").alias("row_key"))
        .agg(F.collect_list(F.struct("place.line_no", "line_key", "head", "tail")).alias("wanted"))
    )
    lines = (
        texts.join(wanted, "row_key")
        # The same columns as in the last join of dedup_lines, so that both share one exchange.
        .select("doc_id", "row_key", F.explode(let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda w: F.struct(
            w.alias("of"), F.get(lines, w["line_no"]).alias("line")
        )))).alias("w"))
        .select(
            "w.of.line_key",
            F.struct("doc_id", "row_key", "w.of.line_no").alias("place"),
            # One letter names the halves shared with other lines, the line follows. As text
            # it takes a fraction of what its words would take.
            F.concat(
                F.when(F.col("w.of.head") & F.col("w.of.tail"), "b").when(F.col("w.of.head"), "h").otherwise("t"), _trimmed(F.col("w.line"))
            ).alias("line"),
        )
        # Every use below reads the same three columns of this one exchange.
        .repartition("line_key")
    )
    # Exact repeats of a row bring a line again. Its copies must not meet in the running
    # XORs, where they would cancel out.
    here, line = Window.partitionBy("line_key", "copy").orderBy("at"), Window.partitionBy("line_key", "copy")
    before = here.rowsBetween(Window.unboundedPreceding, -1)
    upto = here.rowsBetween(Window.unboundedPreceding, 0)
    shifted = F.xxhash64(F.col("at") - 1, "word")
    words = _split(F.substr("line", F.lit(2)))
    left_out = (
        lines.withColumn("copy", F.monotonically_increasing_id())
        .select("line_key", "place", "copy", F.left("line", F.lit(1)).alias("halves"), F.posexplode(words).alias("at", "word"))
        .select(
            "line_key",
            "place",
            "at",
            "halves",
            F.count("*").over(line).alias("n_words"),
            # Words before the gap keep their positions, words after it move up by one.
            F.coalesce(F.bit_xor(F.xxhash64("at", "word")).over(before), F.lit(0))
            .bitwiseXOR(F.bit_xor(shifted).over(line))
            .bitwiseXOR(F.bit_xor(shifted).over(upto))
            .alias("variant"),
        )
        # Behind a shared first half or before a shared last half: the edit is nowhere else.
        .filter("halves IN ('h', 'b') AND at >= floor(n_words / 2) OR halves IN ('t', 'b') AND at < n_words - floor(n_words / 2)")
        .drop("halves")
    )
    whole = lines.select(
        "line_key",
        "place",
        F.lit(-1).alias("at"),
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(F.transform(words, lambda w, i: F.xxhash64(i, w)), F.lit(0).cast("long"), lambda x, h: x.bitwiseXOR(h)).alias("variant"),
    )
    variants = left_out.union(whole)
    # Distinct lines have distinct places. Asking for the place keeps the columns under all
    # branches the same, and with them the exchange of the texts.
    met = variants.groupBy("variant").agg(F.min("place").alias("low"), F.max("place").alias("high")).filter("low < high")
    # A replaced word leaves equal variants with the gap at the same place; an inserted
    # one makes a variant of the longer line equal to the whole shorter line.
    replaced = F.struct(F.xxhash64(F.lit("replaced"), "n_words", "at", "variant").alias("key"), F.lit(0).alias("side"))
    longer = F.struct(F.xxhash64(F.lit("inserted"), F.col("n_words") - 1, "variant").alias("key"), F.lit(1).alias("side"))
    shorter = F.struct(F.xxhash64(F.lit("inserted"), "n_words", "variant").alias("key"), F.lit(2).alias("side"))
    variants = (
        variants.join(met.select("variant"), "variant")
        .select("line_key", "place", F.explode(F.when(F.col("at") < 0, F.array(shorter)).otherwise(F.array(replaced, longer))).alias("as"))
        .select("line_key", "place", "as.key", "as.side")
    )
    # The earliest line of each side answers for all others that share the key.
    first = lambda side: F.min(F.when(F.col("side") == side, F.struct("place", "line_key")))
    earliest = variants.groupBy("key").agg(first(0).alias("same"), first(1).alias("long"), first(2).alias("short"))
    partner = F.when(F.col("side") == 0, F.col("same")).when(F.col("side") == 1, F.col("short")).otherwise(F.col("long"))
    matches = (
        variants.join(earliest, "key")
        .select("line_key", "place", partner.alias("partner"))
        .filter(F.col("partner.place") < F.col("place"))
        .select("line_key", "place", F.col("partner.line_key").alias("partner_key"), F.col("partner.place").alias("partner_place"))
        .distinct()
    )
    partners = lines.toDF("partner_key", "partner_place", "partner")
    return (
        matches.join(lines, ["line_key", "place"])
        .join(partners, ["partner_key", "partner_place"])
        .filter(_one_edit_apart(words, _split(F.substr("partner", F.lit(2)))))
        .select("line_key")
        .distinct()
    )


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Every document with its repeated lines removed: row_key, doc_id, text,
    n_lines and n_removed.

    A line goes when an equal or near line starts earlier: in a document with a smaller
    id, or higher up in the same one. Whether it goes is judged on the input, not on
    what is left. Lines of fewer than ``min_words`` words go only when an earlier line
    has the same words; lines without words always stay, and so do the lines of exact
    repeats of a row, which count as the same place. Missing and empty texts come back
    empty, with one empty line.
    """
    texts = read_texts(docs, id_column, text_column)
    words = _words(F.col("line"))
    lines = (
        texts.select("row_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(F.struct("doc_id", "row_key", "line_no").alias("place"), words.alias("words"))
        .filter(F.size("words") > 0)
    )
    # Lines without halves are not compared with near ones.
    halves = [F.when(F.size("words") >= min_words, h) for h in _half_keys(F.col("words"), F.size("words"))]
    distinct = cut_lineage(
        lines.select("place", F.xxhash64("words").alias("line_key"), *[h.alias(f"half_{i + 1}") for i, h in enumerate(halves)])
        .groupBy("line_key")
        .agg(F.min("place").alias("place"), F.count("*").alias("copies"), *[F.min(f"half_{i}").alias(f"half_{i}") for i in range(1, 5)])
    )
    near = _near_earlier(texts, distinct).withColumn("near", F.lit(True))
    # Where the earliest occurrence goes too, every occurrence does.
    judged = distinct.join(near, "line_key", "left").filter("near OR copies > 1").select(
        "line_key", F.when(F.col("near"), F.lit(None)).otherwise(F.col("place")).alias("kept")
    )
    removed = (
        lines.select("place", F.xxhash64("words").alias("line_key"))
        .join(judged, "line_key")
        .filter(F.col("kept").isNull() | (F.col("place") != F.col("kept")))
        .groupBy(F.col("place.row_key").alias("row_key"))
        .agg(F.collect_set("place.line_no").alias("removed"))
    )
    every = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("removed"))
    rest = let(every, lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return texts.join(removed, "row_key", "left").select(
        "row_key",
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.size(every).alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"),
    )
