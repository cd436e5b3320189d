"""Personal data in texts, and the terms that would give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Removing those is not enough when other words identify the same person, so the
corpus is asked how much a term tells about a protected value next to it: the
share of the term's texts in which that value is near, and the pointwise
mutual information of the two.  Terms above the disclosure thresholds are
sanitised as well: generalised to the kind of value they reveal, or removed when
they reveal it almost always.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.texts import bound
from shopmarts.sources.workspace import cut_lineage

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# The patterns take whole runs of characters at once (++) and start only where a
# run starts or the last match ended (\G), so long texts take linear time.  Where
# only a digit can start a match, (?=[0-9]) turns other characters down first.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string,becomes:string>>"
#: Findings are taken in blocks of this size: an array that grows by one entry at a
#: time is copied each time, so very long texts would take quadratic time otherwise.
BLOCK = 128
#: Characters in a piece of text from which surroundings are cut.
PIECE = 1024
SPACE = r"[\x20\x09-\x0D]+"
MARKS = ".,!?;:'\"()[]<>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
        "term": F.lit(True),
    }[kind]


def _blocks(items: Column) -> Column:
    """``items`` in arrays of ``BLOCK`` entries; an empty array is one empty block."""

    def cut(whole: Column) -> Column:
        last = F.floor((F.greatest(F.size(whole), F.lit(1)) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(whole, b * BLOCK + 1, BLOCK))

    return bound(items, cut)


def spans_of(text: Column, pattern: Column, kind: str, becomes: Callable[[Column], Column] | None = None) -> Column:
    """All valid matches of ``pattern`` with their positions in code points.

    The matches and the text between them, taken in turn, add up to the
    positions.  ``becomes`` gives what stands for a match in the sanitised
    text, its kind in angle brackets by default.
    """
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))
    becomes = becomes or (lambda value: F.lit(f"<{kind}>"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["between"])
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), piece["found"].alias("value"), becomes(piece["found"]).alias("becomes"))
        keep = piece["found"].isNotNull() & _valid(kind, piece["found"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    pieces = F.arrays_zip(between.alias("between"), found.alias("found"))
    by_block = F.transform(_blocks(pieces), lambda block: F.aggregate(block, start, step))
    return F.when(F.size(found) > 0, F.aggregate(by_block, start, join, lambda s: s["spans"])).otherwise(F.array().cast(SPAN))


def pattern_spans(text: Column) -> Column:
    """The matches of all patterns, by start and then in the order of ``PATTERNS``."""
    spans = {kind: spans_of(text, F.lit(p), kind) for kind, p in PATTERNS.items()}
    # The e-mail pattern tries every word, which only texts with an @ are worth.
    spans["email"] = F.when(text.contains("@"), spans["email"]).otherwise(F.array().cast(SPAN))
    return F.array_sort(F.concat(*spans.values()))


def _terms(text: Column) -> Column:
    words = F.transform(F.split(F.lower(text), SPACE), lambda w: F.btrim(w, F.lit(MARKS)))
    return F.filter(F.array_distinct(words), lambda w: (F.length(w) >= 3) & w.rlike(r"^\p{L}[\p{L}\p{N}_-]*$"))


def revealing_terms(found: DataFrame, least_places: int = 5, share: float = 0.8, bits: float = 3.0, near: int = 80) -> DataFrame:
    """(term, doc_id, text_key, kind, share): terms that disclose a protected
    value, with every document that uses them.

    A term counts as near a value within ``near`` characters.  Pairs seen in
    fewer than ``least_places`` different surroundings are coincidence, and
    copies of one passage are one surrounding.  A term is revealing when at
    least ``share`` of all texts that use it have the value near it and
    when it makes the value 2**``bits`` times likelier than it is anywhere.
    Documents with the same text count as one text throughout.
    """
    around = found.filter(F.size("surroundings") > 0).select("text_key", F.explode("surroundings").alias("s"))
    pairs = around.select("text_key", F.col("s.kind"), F.xxhash64("s.value").alias("value"), F.xxhash64("s.near").alias("place"), F.explode(_terms(F.col("s.near"))).alias("term"))
    pairs = cut_lineage(pairs)
    pair = ["term", "value", "kind"]
    often = pairs.drop("text_key").distinct().groupBy(pair).agg(F.count(F.lit(1)).alias("places")).filter(F.col("places") >= least_places)
    texts_near = pairs.drop("place").distinct().groupBy(pair).agg(F.count(F.lit(1)).alias("texts"))
    together = often.drop("places").join(texts_near, pair)
    # A term has at least as many uses as it has near any protected value;
    # that rules out common words before uses are counted in all texts.
    uses_near = pairs.select("term", "text_key").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("uses_near"))
    together = cut_lineage(together.join(uses_near, "term").filter(F.col("texts") >= share * F.col("uses_near")).drop("uses_near"))
    if together.isEmpty():
        return found.select(F.lit("").alias("term"), "doc_id", "text_key", F.lit(0).alias("kind"), F.lit(0.0).alias("share")).limit(0)
    # How common terms and values are is counted over all texts.  Splitting those
    # into terms is costly, so the uses found are kept for the result.
    wanted = together.select("term").distinct()
    uses = cut_lineage(found.select("doc_id", "text_key", F.explode(_terms(F.col("text"))).alias("term")).join(wanted, "term"))
    used = uses.groupBy("term").agg(F.count_distinct("text_key").alias("uses"))
    values = (
        found.select("text_key", F.explode(F.transform("spans", lambda s: F.xxhash64(F.lower(s["value"])))).alias("value"))
        .groupBy("value")
        .agg(F.count_distinct("text_key").alias("mentions"))
    )
    total = found.select("text_key").distinct().count()
    part = F.col("texts") / F.col("uses")
    information = F.log2(part * total / F.col("mentions"))
    told = together.join(used, "term").join(values, "value").filter((part >= share) & (information >= bits))
    terms = cut_lineage(told.groupBy("term").agg(F.max_by("kind", part).alias("kind"), F.max(part).alias("share")))
    return uses.join(terms, "term")


def _surroundings(text: Column, spans: Column, near: int) -> Column:
    """Per span its kind, value and the words within ``near`` characters of it."""

    def cut(pieces: Column, start: Column, length: Column) -> Column:
        i = F.floor(start / PIECE).cast("int")
        two = F.concat(F.coalesce(F.get(pieces, i), F.lit("")), F.coalesce(F.get(pieces, i + 1), F.lit("")))
        return F.substring(two, (start - i * PIECE + 1).cast("int"), length.cast("int"))

    def surrounding(pieces: Column, span: Column) -> Column:
        first = F.greatest(span["start"] - near, F.lit(0))
        before, after = cut(pieces, first, span["start"] - first), cut(pieces, span["end"], F.lit(near))
        # The outermost words may be cut in half.
        whole = F.concat_ws(" ", F.regexp_replace(before, r"^[^\x20\x09-\x0D]+", ""), F.regexp_replace(after, r"[^\x20\x09-\x0D]+$", ""))
        return F.struct(span["kind"].alias("kind"), F.lower(span["value"]).alias("value"), whole.alias("near"))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, bound(pieces, lambda p: F.transform(spans, lambda s: surrounding(p, s))))


def sanitize_personal_data(docs: DataFrame, near: int = 80, removed_share: float = 0.95, **thresholds) -> DataFrame:
    """Per row of ``docs``: doc_id, spans, an array of (start, kind, end, value,
    becomes), and text, in which every span is replaced by what it becomes.

    ``kind`` is an index into ``KINDS``; positions are code points of the
    original text, end exclusive; spans are in order of start and kind.  The
    patterns' own matches always stay and become their kind, as in
    ``<email>``; revealing terms come on top as kind "term".  A term becomes
    the kind of value that it reveals, or nothing when at least
    ``removed_share`` of its texts have that value near it.  Null and empty
    texts have no spans; both give an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    spanned = docs.select("doc_id", text.alias("text")).withColumn("spans", pattern_spans(F.col("text")))
    found = cut_lineage(
        spanned.select("doc_id", F.xxhash64("text").alias("text_key"), "text", "spans", _surroundings(F.col("text"), F.col("spans"), near).alias("surroundings"))
    )
    used = revealing_terms(found, near=near, **thresholds)
    spans = F.col("spans")
    if not used.isEmpty():
        kind = F.element_at(F.array(*[F.lit(f"<{k}>") for k in KINDS]), F.col("kind") + 1)
        used = used.withColumn("becomes", F.when(F.col("share") >= removed_share, "").otherwise(kind))
        listed = used.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
            F.map_from_entries(F.collect_set(F.struct("term", "becomes"))).alias("terms")
        )
        # Few documents use such terms; written first, their size is known and the texts need no shuffle.
        listed = cut_lineage(listed)
        found = found.join(listed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
        quoted = F.array_join(F.transform(F.map_keys("terms"), lambda t: F.concat(F.lit("\\Q"), t, F.lit("\\E"))), "|")
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}_-])(?:"), quoted, F.lit(r")(?![\p{L}\p{N}_-])"))
        more = spans_of(F.col("text"), pattern, "term", lambda value: F.coalesce(F.element_at("terms", F.lower(value)), F.lit("")))
        spans = F.when(F.col("terms").isNull(), spans).otherwise(F.array_sort(F.concat(spans, more)))
    return found.select("doc_id", "text", spans.alias("spans")).select("doc_id", "spans", sanitized(F.col("text"), F.col("spans")).alias("text"))


def find_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """doc_id and spans of :func:`sanitize_personal_data`, for readers that need no texts."""
    return sanitize_personal_data(docs, **settings).select("doc_id", "spans")


def sanitized(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by what it becomes; of overlapping
    spans the first names the gap."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def cut(text: Column, start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def block(state: Column, spans: Column) -> Column:
        """One block of spans, in the stretch of text from the last one to its end."""
        reached = F.greatest(state["at"], F.array_max(F.transform(spans, lambda s: s["end"])))
        begin = F.struct(state["at"].alias("at"), F.lit("").alias("done"), state["at"].alias("from"), cut(text, state["at"], reached).alias("stretch"))

        def step(inner: Column, span: Column) -> Column:
            kept = cut(inner["stretch"], inner["at"] - inner["from"], span["start"] - inner["from"])
            done = F.when(span["start"] < inner["at"], inner["done"]).otherwise(F.concat(inner["done"], kept, span["becomes"]))
            return F.struct(F.greatest(inner["at"], span["end"]).alias("at"), done.alias("done"), inner["from"].alias("from"), inner["stretch"].alias("stretch"))

        return F.struct(reached.alias("at"), F.concat(state["done"], F.aggregate(spans, begin, step, lambda s: s["done"])).alias("done"))

    joined = F.aggregate(_blocks(spans), start, block, lambda s: F.concat(s["done"], cut(text, s["at"], F.length(text).cast("bigint"))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
