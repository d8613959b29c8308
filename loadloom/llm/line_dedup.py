"""Removal of repeated runs of lines, found by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each document offers only the smallest line hash of every window as a fingerprint. Equal runs hold
equal windows, so they are certain to share one. Positions whose fingerprint occurs elsewhere are
extended both ways, and equal extensions are compared with their earliest position. A line in a
third of all documents thus costs one row per occurrence, and never a row per pair.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.corpus import ROW_KEY, row_key, text_or_empty, join_decisions
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize

INLINE_WHITESPACE = " \t\x0b\x0c\r"
_RUNS_TYPE = "array<struct<first:int,last:int>>"


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Delete from ``text`` each run of lines that has occurred before, in any document.

    A run counts from ``min_lines`` lines or from ``min_words`` words, so one long line is a run and
    a short stock phrase is not. Earlier means in a smaller ``doc_id``, or further up in the same
    text; the first occurrence of every line therefore stays. Lines end at a line feed and are
    compared without the white space around them. Blank lines neither count nor interrupt a run,
    and go only from inside one. ``removed_runs`` lists the ``first`` and ``last`` line of what was
    deleted, from 0, and ``removed_lines`` counts the lines.

    A null or empty text stays as it is, a text that loses all its lines becomes empty, and texts of
    any length are searched whole. A null id is the earliest. Rows with one id are ordered by a hash
    of their texts, and rows equal in both are one document and get one result. An empty table gives
    no rows. Other columns pass through, except those named like the results.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    key = row_key("text")
    lined = materialize(
        documents.select(key.alias(ROW_KEY), _non_blank_lines(min_words).alias("lines"))
    )
    anchors = _winnow_fingerprints(lined, min_lines, min_words)
    shared = (
        anchors.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    matched = lookup_join(anchors, shared, ["fingerprint"], "left_semi")
    runs = materialize(_extend_matches(matched, min_lines, min_words))

    place = F.struct(ROW_KEY, "first")
    origins = runs.groupBy("run").agg(
        F.min(place).alias("origin"), F.max(place).alias("latest")
    )
    repeated = origins.filter(F.col("origin") < F.col("latest")).drop("latest")
    later = lookup_join(runs, repeated, ["run"], "inner", place > F.col("origin"))
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    cuts = later.groupBy(ROW_KEY).agg(spans.alias("spans"))
    cuts = cuts.select(
        ROW_KEY, _merge_spans(F.col("spans"), min_lines).alias("removed_runs")
    )
    return _remove_runs(join_decisions(documents, key, cuts, sparse=True))


def _non_blank_lines(min_words: int) -> Column:
    """The lines that are not blank: ``hash``, ``number``, and ``words`` up to ``min_words``."""
    trimmed = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: F.btrim(line, F.lit(INLINE_WHITESPACE)),
    )

    def described(line: Column, number: Column) -> Column:
        words = F.size(F.split(line, f"[{INLINE_WHITESPACE}]+", min_words))
        fields = (
            F.xxhash64(line).alias("hash"),
            number.alias("number"),
            words.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    return F.array_compact(F.transform(trimmed, described))


def _max_run_length(min_lines: int) -> int:
    """Any longer match is the union of overlapping runs of this many lines."""
    return max(min_lines, 2)


def _meets_run_threshold(lines: Column, min_lines: int, min_words: int) -> Column:
    words = F.aggregate(lines["words"], F.lit(0), lambda total, more: total + more)
    return (F.size(lines) >= min_lines) | (words >= min_words)


def _winnow_fingerprints(lined: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Winnow: a row for each selected line, with the lines ``around`` it and its ``offset`` there.

    The window at a line is the shortest run that starts there. Of equal minima the leftmost wins.
    """
    lines = F.col("lines")
    extent = _max_run_length(min_lines)

    def window(ahead: Column) -> Column:
        stretches = [F.slice(ahead, 1, length) for length in range(1, min_lines + 1)]
        return F.coalesce(
            *[
                F.when(_meets_run_threshold(s, min_lines, min_words), s)
                for s in stretches
            ]
        )

    def selected(_: Column, start: Column) -> Column:
        hashes = _let(_slice_array(lines, start, start + min_lines), window)["hash"]
        return start + _let(hashes, lambda h: F.array_position(h, F.array_min(h))) - 1

    places = F.array_distinct(F.array_compact(F.transform(lines, selected)))

    def anchor(place: Column) -> Column:
        start = F.greatest(place - (extent - 1), F.lit(0)).cast("int")
        offset = place.cast("int") - start
        return F.struct(
            lines[place]["hash"].alias("fingerprint"),
            _slice_array(lines, start, start + offset + extent).alias("around"),
            offset.alias("offset"),
        )

    anchors = lined.select(ROW_KEY, F.inline_outer(F.transform(places, anchor)))
    return anchors.filter(F.col("fingerprint").isNotNull())


def _extend_matches(matched: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Extend each position to the left and right into every run within the :func:`_extent`."""
    around = F.col("around")
    offset = F.col("offset")
    extent = _max_run_length(min_lines)
    stretches = [
        F.when(
            (offset >= left) & (offset + right < F.size(around)),
            F.slice(around, offset - left + 1, left + 1 + right),
        )
        for left in range(extent)
        for right in range(extent - left)
    ]
    run = F.col("lines")
    return (
        matched.select(ROW_KEY, F.explode(F.array(*stretches)).alias("lines"))
        .filter(run.isNotNull() & _meets_run_threshold(run, min_lines, min_words))
        .select(
            ROW_KEY,
            F.xxhash64(run["hash"]).alias("run"),
            F.array_min(run["number"]).alias("first"),
            F.array_max(run["number"]).alias("last"),
        )
    )


def _merge_spans(spans: Column, min_lines: int) -> Column:
    """Join sorted spans that overlap or touch into maximal runs."""
    # So few spans start inside one span that these many predecessors include the furthest end.
    lookback = _max_run_length(min_lines) ** 2

    def reach(count: Column) -> Column:
        start = F.greatest(count - lookback, F.lit(0))
        return F.array_max(_slice_array(spans, start, count)["last"])

    def opens_run(place: Column) -> Column:
        return F.coalesce(F.get(spans, place)["first"] > reach(place) + 1, F.lit(True))

    def between(cuts: Column) -> Column:
        def run(end: Column, number: Column) -> Column:
            return F.struct(
                spans[cuts[number]]["first"].alias("first"), reach(end).alias("last")
            )

        return F.transform(F.slice(cuts, 2, F.size(cuts)), run)

    return _let(F.filter(F.sequence(F.lit(0), F.size(spans)), opens_run), between)


def _remove_runs(documents: DataFrame) -> DataFrame:
    runs = F.col("removed_runs")

    def remaining(lines: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), F.transform(runs["last"], lambda last: last + 1)
        )
        stops = F.concat(runs["first"], F.array(F.size(lines)))
        gaps = F.zip_with(
            starts, stops, lambda start, stop: _slice_array(lines, start, stop)
        )
        return F.array_join(F.flatten(gaps), "\n")

    shortened = F.when(runs.isNotNull(), _let(F.split("text", "\n"), remaining))
    listed = F.coalesce(runs, F.array().cast(_RUNS_TYPE))
    lost = F.aggregate(
        listed, F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1
    )
    return documents.withColumns(
        {
            "text": F.coalesce(shortened, "text"),
            "removed_runs": listed,
            "removed_lines": lost,
        }
    )


def _slice_array(array: Column, start: Column, stop: Column) -> Column:
    """The elements from ``start`` up to ``stop``. In a lambda, ``slice`` would copy all of them."""
    blanks = F.array_repeat(F.lit(0), F.least(stop, F.size(array)) - start)
    return F.transform(blanks, lambda _, step: array[start + step])


def _let(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to ``value``, which is computed once however often it is mentioned."""
    return F.transform(F.array(value), function)[0]
