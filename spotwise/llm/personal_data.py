"""Find personal data: by form, and by the phrases that tend to introduce it.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that patterns
recognise. Numbers and handles in other forms are found by bootstrapping. Entities found
by form are the seeds. The two words before an entity make a lexical pattern, and patterns
and the entities they introduce form a graph. A pattern scores the share of what it
introduces that is known to be of a kind; an entity scores the best of its patterns. A few
rounds spread scores over the graph, and what good patterns introduce is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwise.llm.hashing import pieces
from spotwise.llm.texts import cut_lineage, read_texts

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
CONFIDENCE = 0.8
# A pattern must introduce so many different known entities to be trusted.
SUPPORT = 5

# Each address has one @, so its domain is matched first and the name before it after that.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from the later ones too.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9@]\S*")
_WORD = re.compile(r"[^\W\d_]+")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every entity recognised by its form, in order."""
    found, last = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > last and text[start - 1] in _NAME_CHARS:
                start -= 1
            if start < match.start():
                found.append((start, match.end(), "email"))
                last = match.end()
    for match in _IP.finditer(text):
        # Python turns no text of more than 4300 digits into a number, leading zeros included.
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def mentions(text: str, entities: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str | None, str, str]]:
    """Start, end, kind if known, pattern and value of everything that may be personal
    data: the entities, and other tokens with a digit or @. The pattern is the two words
    before it; without two words close by there is no mention."""
    spots, covered = list(entities), 0
    taken = iter([*entities, (len(text) + 1, len(text) + 1, None)])
    ahead = next(taken)
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        while start > covered and not text[start - 1].isspace():
            start -= 1
        while ahead[0] < end:
            covered, ahead = max(covered, ahead[1]), next(taken)
        if start >= covered:
            token = text[start:end]
            inner = token.strip("\"'.,;:!?()[]{}<>*#$%&")
            if inner:
                start += token.index(inner)
                spots.append((start, start + len(inner), None))
        covered = max(covered, end)
    for start, end, kind in spots:
        words = _WORD.findall(text[max(0, start - 60) : start])[-2:]
        if len(words) == 2:
            yield start, end, kind, " ".join(words).lower(), text[start:end]


def _confident_patterns(seen: DataFrame) -> DataFrame:
    """Patterns and the kind of personal data they reliably introduce."""
    edges = cut_lineage(seen.groupBy("pattern", "value").agg(F.max("kind").alias("known")))
    kinds = F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind")
    # Only patterns that introduce enough known entities can ever be trusted.
    rich = edges.groupBy("pattern", F.col("known").alias("kind")).agg(F.count("known").alias("seeds")).filter(F.col("seeds") >= SUPPORT)
    edges = edges.join(rich.select("pattern").distinct(), "pattern")
    scores = edges.filter("known IS NOT NULL").select("value", F.col("known").alias("kind"), F.lit(1.0).alias("score")).distinct()
    spread = edges.select("pattern", "value", kinds)
    for _ in range(ROUNDS):
        patterns = (
            spread.join(scores, ["value", "kind"], "left")
            .groupBy("pattern", "kind")
            .agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("confidence"))
            .filter("confidence > 0")
        )
        best = spread.join(patterns, ["pattern", "kind"]).groupBy("value", "kind").agg(F.max("confidence").alias("score"))
        known = scores.filter("score = 1.0")
        scores = cut_lineage(known.union(best.join(known, ["value", "kind"], "left_anti").select("value", "kind", "score")))
    return (
        patterns.join(rich, ["pattern", "kind"])
        .filter(F.col("confidence") >= CONFIDENCE)
        .groupBy("pattern")
        .agg(F.max_by("kind", "confidence").alias("kind"))
    )


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas, by start and then kind."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(F.array(*[F.lit(k) for k in KINDS]), s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """row_key, doc_id, known and learnt for every row: arrays of (start, kind, end) with
    offsets in code points, the end excluded, and the kind as its place in KINDS.
    ``known`` has what was recognised by form; spans of different kinds may overlap.
    ``learnt`` has what trusted patterns introduce besides. Missing and empty texts have
    neither."""
    texts = read_texts(docs, id_column, text_column)
    number = pa.int64()
    span = pa.struct([("start", number), ("kind", number), ("end", number)])
    mention = pa.struct([("start", number), ("end", number), ("kind", pa.string()), ("pattern", pa.string()), ("value", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in pieces(batches):
            known = [known_forms(t) for t in rows]
            seen = [[dict(zip(mention.names, m, strict=True)) for m in mentions(t, k)] for t, k in zip(rows, known, strict=True)]
            spans = [[{"start": s, "kind": KINDS.index(k), "end": e} for s, e, k in found] for found in known]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(seen, pa.list_(mention))],
                names=["row_key", "doc_id", "known", "mentions"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    found = cut_lineage(texts.mapInArrow(
        find, f"row_key bigint, doc_id {kind}, known array<struct<start:bigint,kind:bigint,end:bigint>>, "
        "mentions array<struct<start:bigint,end:bigint,kind:string,pattern:string,value:string>>"
    ))
    seen = found.select("row_key", F.explode("mentions").alias("m")).select("row_key", "m.*")
    trusted = _confident_patterns(seen.select("pattern", "value", "kind"))
    number_of = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")) - 1
    learnt = (
        seen.filter("kind IS NULL").drop("kind").join(trusted, "pattern")
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set(F.struct("start", number_of.alias("kind"), "end"))).alias("learnt"))
    )
    return found.drop("mentions").join(learnt, "row_key", "left").withColumn(
        "learnt", F.coalesce("learnt", F.expr("cast(array() as array<struct<start:bigint,kind:bigint,end:bigint>>)"))
    )
