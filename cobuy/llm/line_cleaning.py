"""Line-first cleaning of documents, with DataFrame functions only.

Rules look at one line at a time: symbol-ridden lines, shouted lines, menu
rows and boilerplate notices are removed.  A document is kept when enough of
its words survive and it passes two rules on the whole text: a minimum length
and a limit on words inside repeated three-word windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50

# Line rules, per word of the line: symbols, and shouting marks.
MAX_SYMBOLS_PER_WORD = 0.3
MAX_SHOUTS_PER_WORD = 0.3
# A menu row: several items with separators and no sentence end.
MENU_SEPARATORS = r"[|»›•·]"
MIN_MENU_SEPARATORS = 2
# Notices that sites put on every page; only short lines are tested.
BOILERPLATE = (
    r"(?i)(all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept (all )?cookies"
    r"|uses cookies|enable javascript|subscribe to our newsletter|sign up for our newsletter"
    r"|skip to (main )?content|back to top|log ?in to comment)"
)
MAX_BOILERPLATE_CHARS = 160


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule.

    Most lines have none of the characters that the first three rules count;
    one search settles those.
    """
    words = F.size(F.split(F.btrim(line, F.lit(SPACES)), SPACE))
    marked = (
        (F.regexp_count(line, F.lit(SYMBOLS)) > MAX_SYMBOLS_PER_WORD * words)
        | (F.regexp_count(line, F.lit("!")) > MAX_SHOUTS_PER_WORD * words) & (words >= 3)
        | (F.regexp_count(line, F.lit(MENU_SEPARATORS)) >= MIN_MENU_SEPARATORS) & ~line.rlike(r"[.!?]\W*$")
    )
    return F.when(line.rlike(r"[#*$%&|<>!»›•·]"), marked).otherwise(F.lit(False)) | (
        (F.octet_length(line) <= MAX_BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)
    )


def with_text_measures(docs: DataFrame) -> DataFrame:
    """Adds the measures of a text to its row, in a struct column ``measures``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, the words inside three-word windows found at least
    twice in the text.  A null text measures 0 everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    row = docs.select(
        F.struct(*columns).alias("row"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE)).alias("words"),
    )
    count = F.size("words")
    row = row.select(
        "row",
        "words",
        count.cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
    )
    # A window is its hash and its position.  Sorted, equal windows are
    # neighbours.
    windows = F.transform(
        F.sequence(F.lit(0), count - 3),
        lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"),
            i.cast("long").alias("at"),
        ),
    )
    none = F.array().cast("array<struct<hash:bigint,at:bigint>>")
    row = row.select(
        "row", "n_words", "word_chars", F.when(count >= 4, F.sort_array(windows)).otherwise(none).alias("windows")
    )
    # Outside the array get() is null, which filter() takes as false.
    marked = F.filter(
        "windows",
        lambda x, k: (x["hash"] == F.get("windows", k - 1)["hash"]) | (x["hash"] == F.get("windows", k + 1)["hash"]),
    )
    row = row.select(
        "row", "n_words", "word_chars",
        F.sort_array(F.transform(marked, lambda x: x["at"])).alias("repeated"),
    )
    # A window covers three words, less where the next repeated window begins.
    covered = F.aggregate(
        F.transform("repeated", lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get("repeated", k + 1) - x, F.lit(3).cast("long")))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    lines = F.filter(F.split(F.coalesce(F.col("row.text"), F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    measures = F.struct(
        "n_words",
        "word_chars",
        F.regexp_count(F.coalesce(F.col("row.text"), F.lit("")), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )
    return row.select("row", measures.alias("measures"))


def clean_lines(docs: DataFrame) -> DataFrame:
    """Measures every document, removes failing lines and judges what is left.

    Returns one row per input row: ``row`` (the input columns), ``measures``
    (see ``with_text_measures``), ``clean_text`` (the text without failing
    lines; null for a null text), ``base_failed`` (too few words, or too many
    in repeated windows) and ``kept``.
    """
    measured = with_text_measures(docs)
    text = F.col("row.text")
    lines = F.split(text, "\n")
    words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    cleaned = measured.select(
        "*",
        lines.alias("lines"),
        F.filter(lines, line_fails).alias("failed"),
        ((words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)).alias("base_failed"),
    )
    # Equal lines pass or fail together, so the failed ones can be taken away by value.
    some = F.size("failed") > 0
    left = F.filter("lines", lambda line: ~F.array_contains("failed", line))
    lost = F.when(some, F.regexp_count(F.array_join("failed", "\n"), F.lit(WORD))).otherwise(0)
    return cleaned.select(
        "row",
        "measures",
        F.when(some, F.array_join(left, "\n")).otherwise(text).alias("clean_text"),
        "base_failed",
        (~F.col("base_failed") & (100 * lost <= MAX_LOST_PERCENT * words)).alias("kept"),
    )


def kept_documents(docs: DataFrame) -> DataFrame:
    """``row`` and ``clean_text`` of the documents that ``clean_lines`` keeps."""
    # A filter would be moved below the measures, which repeats their
    # expressions inside it many times over.  Exploding null drops a row too.
    passed = F.when(F.col("kept"), F.array(F.struct("row", "clean_text")))
    return clean_lines(docs).select(F.explode(passed).alias("passed")).select("passed.*")
