"""Fingerprints of documents whose likeness estimates weighted word overlap.

Method: consistent weighted sampling. For each position of the fingerprint, every word of
a text draws a sample from gamma and uniform variates that depend on the word alone and
from its weight, here how often the text has it. The word with the smallest sample fills
the position. Two texts agree in a position with a probability equal to the generalised
Jaccard similarity of their word counts (sum of minima over sum of maxima).

Everything is built-in functions. A text's words are counted inside its row, so that only
finished fingerprints are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwise.llm.texts import let, read_texts

POSITIONS = 32


def _word_counts(text: Column) -> Column:
    """An array of (word hash, count), one for each distinct lower-case word."""
    words = F.array_remove(F.split(F.translate(F.lower(text), "\n\t\r", "   "), " "), "")

    def counted(hashes: Column) -> Column:
        # In sorted order a word's copies stand together: a count is the way to the next word.
        firsts = F.filter(
            F.transform(hashes, lambda h, i: F.when((i == 0) | (h != F.get(hashes, i - 1)), i)), lambda i: i.isNotNull()
        )
        return let(firsts, lambda at: F.transform(at, lambda i, n: F.struct(
            F.get(hashes, i).alias("word"), (F.coalesce(F.get(at, n + 1), F.size(hashes)) - i).alias("times")
        )))

    return let(F.array_sort(F.transform(words, lambda w: F.xxhash64(w))), counted)


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1, both excluded, from some bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1)) + 0.5) / float(1 << width)


def _sample(position: int) -> Column:
    """The sample of the columns word and log_times, packed so that a smaller number is a
    smaller sample and equal numbers come from equal draws: 36 bits of its logarithm,
    then 27 bits of a hash."""
    one, two = F.xxhash64("word", F.lit(2 * position)), F.xxhash64("word", F.lit(2 * position + 1))
    rate = -F.log(_uniform(one, 0, 21) * _uniform(one, 21, 21))
    shift = _uniform(one, 42, 22)
    level = F.floor(F.col("log_times") / rate + shift)
    log_sample = F.log(-F.log(_uniform(two, 0, 32) * _uniform(two, 32, 32))) - rate * (level - shift + 1)
    leading = F.floor(F.greatest(F.lit(-120.0), F.least(F.lit(120.0), log_sample)) * float(1 << 28)).cast("long")
    return F.shiftleft(leading, 27).bitwiseOR(F.xxhash64("word", level).bitwiseAND(F.lit((1 << 27) - 1)))


def fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", positions: int = POSITIONS) -> DataFrame:
    """row_key, doc_id and fingerprint (an array of ``positions`` whole numbers) of every
    distinct pair of id and text.

    Equal texts have equal fingerprints. Words are lower-case and parted by white space;
    texts without words, missing ones too, share a fingerprint of their own.
    """
    texts = read_texts(docs, id_column, text_column)
    words = texts.select("row_key", "doc_id", F.explode_outer(_word_counts(F.col("text"))).alias("w")).select(
        "row_key", "doc_id", F.col("w.word").alias("word"), F.log(F.col("w.times").cast("double")).alias("log_times")
    )
    lowest = [F.min(_sample(i)).alias(f"p{i}") for i in range(positions)]
    return words.groupBy("row_key", "doc_id").agg(*lowest).select(
        "row_key", "doc_id", F.array(*[F.hash(f"p{i}") for i in range(positions)]).alias("fingerprint")
    )


def likeness(one: Column, other: Column, positions: int = POSITIONS) -> Column:
    """The share of positions in which two fingerprints agree, from 0 to 1."""
    same = [F.when(F.get(one, F.lit(i)) == F.get(other, F.lit(i)), 1).otherwise(0) for i in range(positions)]
    return reduce(lambda a, b: a + b, same) / float(positions)


def as_text(fingerprint_column: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits, eight for each position."""
    return F.array_join(F.transform(fingerprint_column, lambda v: F.lpad(F.hex(v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
