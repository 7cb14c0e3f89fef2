"""Line-first quality rules, written with built-in Spark expressions only.

Every line is judged by itself: symbols, shouting, navigation, fragments, boilerplate phrases, and
lines the document already had. Failing lines go. A document is rejected when it loses too much of
its text that way, when it has too few words, or when too many of its words lie in repeated runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[ \t-\r]+"
#: Phrases of site furniture, matched in lower-cased lines.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "accept cookies",
    "click here",
    "skip to content",
    "subscribe to our",
    "sign up for",
    "log in to",
    "lorem ipsum",
)
RUN = 5


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def _run_hashes(words: Column) -> Column:
    """Hash of every run of ``RUN`` neighbouring words."""
    return _bind(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda each: F.slice(
            F.transform(each, lambda x, k: F.xxhash64(x, *(F.get(each, k + j) for j in range(1, RUN)))),
            F.lit(1),
            F.greatest(F.size(each) - (RUN - 1), F.lit(0)),
        ),
    )


def _covered(hashes: Column) -> Column:
    """How many words lie in runs whose hash occurs at least twice in ``hashes``."""

    def starts(ordered: Column) -> Column:
        same = lambda run, other: F.coalesce(run["hash"] == F.get(ordered, other)["hash"], F.lit(False))
        marked = F.transform(ordered, lambda run, k: F.when(same(run, k - 1) | same(run, k + 1), run["at"]))
        return F.array_sort(F.array_compact(marked))

    ordered = F.array_sort(F.transform(hashes, lambda x, k: F.struct(x.alias("hash"), k.alias("at"))))
    return F.aggregate(
        _bind(ordered, starts),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["n"] + at + RUN - F.greatest(done["end"], at)).alias("n"), (at + RUN).alias("end")
        ),
        lambda done: done["n"].cast("long"),
    )


def _first_of_each(lines: Column) -> Column:
    """Lines without those that equal an earlier one, in the order of the text."""
    numbered = F.transform(lines, lambda x, k: F.struct(x["line"].alias("line"), k.alias("at"), x["paragraph"].alias("paragraph")))

    def firsts(ordered: Column) -> Column:
        new = F.filter(ordered, lambda x, k: (k == 0) | (x["line"] != F.get(ordered, k - 1)["line"]))
        return F.array_sort(F.transform(new, lambda x: F.struct(x["at"], x["paragraph"], x["line"])))

    back = _bind(F.array_sort(numbered), firsts)
    return F.transform(back, lambda x: F.struct(x["line"].alias("line"), x["paragraph"].alias("paragraph")))


def _joined(lines: Column) -> Column:
    """Text of the lines, with one blank line wherever a new paragraph begins."""

    def text(each: Column) -> Column:
        same = lambda x, k: x["paragraph"] == F.get(each, k - 1)["paragraph"]
        gap = lambda x, k: F.when(k == 0, "").when(same(x, k), "\n").otherwise("\n\n")
        return F.array_join(F.transform(each, lambda x, k: F.concat(gap(x, k), x["line"])), "")

    return _bind(lines, text)


def _good_line(line: Column) -> Column:
    """Whether a line is prose. Lines without a word count as good; they hold nothing to lose."""
    solid = F.length(F.regexp_replace(line, _SPACE, ""))
    symbols = F.length(F.regexp_replace(line, r"[^#*$%&|<>{}\[\]=_~^\\/@+•»]+", ""))
    words = F.size(F.split(F.btrim(line), _SPACE))
    # Many scripts have no case, and their lines may hold a Latin acronym.
    capitals = F.length(F.regexp_replace(line, r"\P{Lu}+", ""))
    letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
    phrases = "|".join(BOILERPLATE)
    besides = F.length(F.regexp_replace(F.lower(line), f"{phrases}|{_SPACE}", ""))
    return ~(
        (symbols * 10 > solid)  # symbols or menu separators between the words
        | ((words >= 5) & ~line.rlike(r"\p{Ll}") & (capitals * 2 > letters))  # shouting
        | ((words < 4) & (words > 1) & ~line.rlike(r"[.!?:;…。！？\"'”»)]\s*$"))  # menu entries and loose fragments
        | (F.lower(line).rlike(phrases) & (besides * 4 <= solid * 3))  # site furniture, a quarter of the line or more
    )


def clean_lines(
    docs: DataFrame, min_words: int = 10, max_repeated_percent: int = 20, max_lost_percent: int = 40
) -> DataFrame:
    """Add the quality measures, the cleaned text and the verdict to every document.

    Works on column ``text`` and replaces columns of the same names as those it adds: ``n_words``
    (runs of anything but ASCII white space), ``word_chars`` (characters in them), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word runs that the text has at least twice), ``clean_text``
    (lines that passed, with a blank line between paragraphs), ``base_failed`` (too few words or too many repeated ones) and ``kept``.

    NULL counts as an empty text: no words, so it fails. Every row is judged by itself, so repeated
    rows get equal results and an empty table stays empty.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept")
    # The caller's columns get plain numbers meanwhile, so that no name can clash.
    own = {f"c{k}": name for k, name in enumerate(docs.columns) if name not in added}
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))
    paragraphs = F.transform(
        F.split(text, r"\n[ \t-\r]*\n"),
        lambda paragraph, k: F.transform(
            F.filter(F.split(paragraph, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
            lambda line: F.struct(line.alias("line"), k.alias("paragraph")),
        ),
    )
    lines = F.flatten(paragraphs)
    split = docs.select(F.col("text").alias("text"), words.alias("_words"), lines.alias("_lines"), *(F.col(name).alias(k) for k, name in own.items()))
    own_lines = F.when(F.size(F.array_distinct("_lines.line")) == F.size("_lines"), F.col("_lines")).otherwise(_first_of_each(F.col("_lines")))
    hashed = split.withColumns({"_runs": _run_hashes(F.col("_words")), "_own_lines": own_lines})
    repeated = F.size(F.array_distinct("_runs")) < F.size("_runs")
    measures = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size("_own_lines")).cast("long"),
        "n_repeat_words": F.when(repeated, _covered(F.col("_runs"))).otherwise(F.lit(0).cast("long")),
        "clean_text": _joined(F.filter("_own_lines", lambda x: _good_line(x["line"]))),
    }
    # A generator is a barrier for the optimizer: filters on the verdict use the measures made here
    # and do not work them out again.
    measured = hashed.select("text", *own, F.inline(F.array(F.struct(*(x.alias(name) for name, x in measures.items())))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    lost = 100 * (F.length(text) - F.length("clean_text")) > max_lost_percent * F.length(text)
    judged = measured.withColumns({"base_failed": failed, "kept": ~failed & ~lost})
    return judged.select(*(F.col(k).alias(name) for k, name in own.items()), *added)
