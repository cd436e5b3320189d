"""Delete runs of lines that an earlier document, or an earlier place, already has.

Winnowing finds them without comparing documents.  From every line, one window
takes the next lines and one the lines before until it has enough words, and the
line with the smallest hash in the window is its fingerprint.  Neighbouring windows
mostly choose the same line, so a document sends out far fewer places than it has
windows.  Two places that share a long enough run of lines share its windows and so
its fingerprints.  Fingerprints that occur at one place only are dropped at once.
From the places of the others, the match is extended to both sides: each window
around the place is looked up among the windows around its other places.  Each line
of a run lies in a window within the run, so the run is the union of its windows;
its first place keeps it and later ones lose it.

Shorter runs, down to a single line, are boilerplate when many different texts
have them, and are then kept at their first place only as well.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.texts import bound
from shopmarts.sources.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def _windows(text: Column, least_words: int) -> Column:
    """The shortest full windows that start or end at each line: line and last (of
    the window), content (a hash of the window), fingerprint and place (of the
    smallest line hash).

    Lines without a word are passed over, so a window never needs more than
    ``least_words`` lines.
    """
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(i.alias("line"), F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words")),
    )
    spoken = F.filter(lines, lambda p: p["words"] > 0)
    none = F.struct(
        F.lit(0).alias("words"),
        F.lit(0).alias("end"),
        F.array().cast("array<bigint>").alias("hashes"),
        F.lit(None).cast("struct<hash:bigint,line:int>").alias("least"),
    )

    def window(first: Column, i: Column, spoken: Column, back: Column) -> Column:
        def grow(w: Column, p: Column) -> Column:
            one = F.array(p["hash"])
            return F.struct(
                (w["words"] + p["words"]).alias("words"),
                p["line"].alias("end"),
                F.when(back, F.concat(one, w["hashes"])).otherwise(F.concat(w["hashes"], one)).alias("hashes"),
                F.least(w["least"], F.struct(p["hash"].alias("hash"), p["line"].alias("line"))).alias("least"),
            )

        grown = F.aggregate(F.slice(spoken, i + 1, least_words), none, lambda w, p: F.when(w["words"] >= least_words, w).otherwise(grow(w, p)))
        # A backward window that needs its last line to be full is a forward window too.
        spare = F.when(back, first["words"]).otherwise(0)
        return F.struct(first["line"].alias("line"), spare.alias("spare"), grown.alias("window"))

    # The outer transforms bind the line hashes, so that they are computed once.
    both_ways = F.flatten(F.transform(F.array(spoken), lambda s: F.array(s, F.reverse(s))))
    all_windows = F.flatten(F.transform(both_ways, lambda s, way: F.transform(s, lambda first, i: window(first, i, s, way == 1))))
    full = F.filter(all_windows, lambda w: w["window"]["words"] - w["spare"] >= least_words)
    return F.transform(
        full,
        lambda w: F.struct(
            F.least(w["line"], w["window"]["end"]).alias("line"),
            F.greatest(w["line"], w["window"]["end"]).alias("last"),
            F.xxhash64(w["window"]["hashes"]).alias("content"),
            w["window"]["least"]["hash"].alias("fingerprint"),
            w["window"]["least"]["line"].alias("place"),
        ),
    )


def _selected_places(text: Column, least_words: int) -> Column:
    """The lines that windows choose: fingerprint, place and the windows around it that chose it."""

    def group(windows: Column) -> Column:
        count = F.size(windows)
        chosen = lambda i: F.get(windows, i)["place"]
        starts = F.filter(F.sequence(F.lit(0), count - 1), lambda i: ~chosen(i).eqNullSafe(chosen(i - 1)))

        def place(starts: Column, first: Column, i: Column) -> Column:
            around = F.slice(windows, first + 1, F.coalesce(F.get(starts, i + 1), count) - first)
            top = F.get(windows, first)
            return F.struct(
                top["fingerprint"].alias("fingerprint"),
                top["place"].alias("place"),
                F.transform(around, lambda w: F.struct(w["line"].alias("line"), w["last"].alias("last"), w["content"].alias("content"))).alias("windows"),
            )

        return F.when(count > 0, bound(starts, lambda s: F.transform(s, lambda first, i: place(s, first, i))))

    return bound(_windows(text, least_words), group)


def _boilerplate(docs: DataFrame, least_words: int, least_texts: int) -> DataFrame:
    """(doc_id, text_key, line, last): the later places of runs that stand in ``least_texts`` different texts."""
    runs = docs.select("doc_id", "text_key", F.explode(_windows(F.col("text"), least_words)).alias("w"))
    runs = cut_lineage(runs.select("doc_id", "text_key", "w.line", "w.last", "w.content"))
    # A run has at least as many places as texts; that rules out most runs before texts are told apart.
    often = cut_lineage(runs.groupBy("content").agg(F.count(F.lit(1)).alias("places")).filter(F.col("places") >= least_texts).select("content"))
    places = cut_lineage(runs.join(often, "content"))
    here = F.struct("doc_id", "text_key", "line")
    by_text = places.groupBy("content", "text_key").agg(F.min(here).alias("first"))
    firsts = by_text.groupBy("content").agg(F.count(F.lit(1)).alias("texts"), F.min("first").alias("first")).filter(F.col("texts") >= least_texts)
    return places.join(cut_lineage(firsts), "content").filter(here > F.col("first")).select("doc_id", "text_key", "line", "last")


def repeated_lines(docs: DataFrame, least_words: int = 30, common_words: int = 5, common_texts: int = 20) -> DataFrame:
    """(doc_id, text_key, lines): numbers of the lines, from 0, that repeat an
    earlier run; text_key is the xxhash64 of the document's text.

    A run counts when it has ``least_words`` words or more, over however many
    lines; blank lines in between do not matter and go with it.  From
    ``common_words`` words on it also counts when ``common_texts`` different
    texts or more have it; copies of a document are one text.  Earlier
    means a smaller doc_id (null first), or further up in the same document.
    Documents without such lines, null and empty texts among them, have no
    row.  Different texts with the same doc_id, or none, are different documents;
    rows with the same doc_id and text are one, and all keep its lines.  A passage that
    very many documents share is one row per document here and is reduced to
    its first place before any join.
    """
    docs = docs.filter(F.length("text") > 0).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    places = docs.select("doc_id", "text_key", F.explode(_selected_places(F.col("text"), least_words)).alias("p"))
    places = cut_lineage(places.select("doc_id", "text_key", "p.*"))
    place = F.struct("doc_id", "text_key", "place")
    repeated = places.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a != b")
    joined = places.join(repeated.select("fingerprint"), "fingerprint")
    matched = cut_lineage(joined.select("doc_id", "text_key", F.inline("windows")))
    here = F.struct("doc_id", "text_key", "line")
    firsts = matched.groupBy("content").agg(F.min(here).alias("first"), F.max(here).alias("last")).filter("first != last")
    later = matched.join(firsts.select("content", "first"), "content").filter(here > F.col("first"))
    later = later.select("doc_id", "text_key", "line", "last").unionByName(_boilerplate(docs, common_words, common_texts))
    return (
        later.select("doc_id", "text_key", F.explode(F.expr("sequence(line, last)")).alias("line"))
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set("line")).alias("lines"))
    )


def drop_repeated_lines(docs: DataFrame, least_words: int = 30, common_words: int = 5, common_texts: int = 20) -> DataFrame:
    """``docs`` with its text shortened by the repeated lines, and two more
    columns in a struct ``dedup``: n_lines and the numbers of the removed lines.

    All other columns stay.  A document that only repeats others keeps an
    empty text; a null text stays null.
    """
    repeated = repeated_lines(docs.select("doc_id", "text"), least_words, common_words, common_texts)
    repeated = repeated.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("lines").alias("_lines"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("_row.text") == F.col("_key"))
    row = docs.select(F.struct("*").alias("_row")).join(repeated, same, "left")
    lines = F.split("_row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
    kept = F.array_join(bound(lines, lambda all_lines: F.transform(left, lambda i: F.get(all_lines, i))), "\n")
    text = F.when(F.col("_lines").isNull(), F.col("_row.text")).otherwise(kept)
    removed = F.coalesce("_lines", F.array().cast("array<int>"))
    dedup = F.struct(F.when(F.length("_row.text") > 0, F.size(lines)).otherwise(0).alias("n_lines"), removed.alias("removed"))
    columns = [text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]
    return row.select(*columns, dedup.alias("dedup"))
