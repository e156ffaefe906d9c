"""Line-first cleaning: judge each line, drop the bad ones, then reject hollowed-out documents.

Each line meets three rules:

* punctuation: it may not be a short fragment without a closing mark, unless it heads a paragraph, nor
  carry symbols or doubled marks on most of its words;
* navigation: it may not be a row of menu entries split by separators;
* boilerplate: it may not be a stock phrase of web pages, nor mostly repeat the word before.

Failing lines leave the text. A document is rejected when it is too short, when long passages
repeat inside it, or when the failing lines held too many of its words. All of it is one projection
over the documents, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.common import free_name, let, words_of
from ticketflow.session import table

#: Words per window when looking for passages that repeat inside a text.
WINDOW = 8

SYMBOLS = r"[#*$%&|<>]"
CLOSING_MARK = r"""[.!?…。！？:;]["'”’»)\]]*\s*$"""
SYMBOL_WORD = r"[#*$%&<>]{2,}(?=\s|$)|[!?]{2,}(?=\s|$)"
SEPARATOR = r"\s[|>»›•·](?=\s)"
#: Without any of these and without SYMBOLS, a text has no marked word and no separator.
MARKS = ("!!", "!?", "?!", "??", "»", "›", "•", "·")
REPEATED_WORD = r"(?<!\S)(\S++)(?=\s+\1(?!\S))"
STOCK_PHRASE = (
    r"(?i)\b(?:all rights reserved|privacy policy|terms (?:of use|and conditions)|cookie (?:policy|settings)"
    r"|(?:we|this site) uses? cookies|enable javascript|click here|read more|sign up for our newsletter"
    r"|share (?:this|on) (?:facebook|twitter)|lorem ipsum)\b"
)


def _repeated_words(words: Column) -> Column:
    """Words lying in an 8-word window that the text holds more than once.

    Window hashes come from doubling: words, pairs, fours, eights. Only texts with a repeated hash
    pay for the sort that finds where the repeated windows start.
    """

    def doubled(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    eights = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        eights = doubled(eights, step)

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated_starts(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        kept = let(
            pairs,
            lambda p: F.filter(
                p,
                lambda x, j: F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(p, F.greatest(j - 1, F.lit(0)))["h"] == x["h"], F.lit(False)) & (j > 0),
            ),
        )
        return F.sort_array(F.transform(kept, lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(repeated_starts(hashes), covered)
        )

    whole = F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))
    return F.when(whole == 0, F.lit(0).cast("long")).otherwise(let(F.slice(eights, 1, whole), count))


def _heads_paragraph(lines: Column, i: Column) -> Column:
    """Whether a full sentence line follows line `i`, directly or after one blank line."""
    after = F.get(lines, i + 1)
    after = F.when(F.size(after["words"]) == 0, F.get(lines, i + 2)).otherwise(after)
    return F.coalesce((F.size(after["words"]) >= 10) & after["line"].rlike(CLOSING_MARK), F.lit(False))


def _line_fails(line: Column, n_words: Column, marked: Column, heading: Column) -> Column:
    """Whether a line with words breaks a rule; `marked` is false for texts without any mark or separator."""
    fragment = (n_words > 2) & (n_words < 10) & ~line.rlike(CLOSING_MARK) & ~heading
    symbols = F.regexp_count(line, F.lit(SYMBOL_WORD)) * 2 > n_words
    menu = F.regexp_count(line, F.lit(SEPARATOR)) * 4 > n_words
    stutter = F.regexp_count(line, F.lit(REPEATED_WORD)) * 3 > n_words
    stock = (n_words < 40) & line.rlike(STOCK_PHRASE)
    return (n_words > 0) & (fragment | stock | (marked & (symbols | menu)) | stutter)


def _measures(text: Column) -> Column:
    """All measures of one text as a struct.

    One nested expression keeps the word arrays out of the rows that pass between operators.
    """

    def of_lines(lines: Column, marked: Column, n_symbols: Column) -> Column:
        judged = F.transform(
            lines,
            lambda x, i: let(
                F.size(x["words"]),
                lambda n: F.struct(
                    x["line"].alias("line"),
                    n.alias("n"),
                    _line_fails(x["line"], n, marked, _heads_paragraph(lines, i)).alias("fails"),
                ),
            ),
        )
        with_words = F.transform(F.filter(lines, lambda x: F.size(x["words"]) > 0), lambda x: x["line"])
        zero = F.lit(0).cast("long")
        return let(
            F.flatten(F.transform(lines, lambda x: x["words"])),
            lambda words: let(
                judged,
                lambda all_lines: F.struct(
                    F.size(words).cast("long").alias("n_words"),
                    F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    n_symbols.alias("n_symbols"),
                    let(with_words, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_dup_lines"),
                    _repeated_words(words).alias("n_repeat_words"),
                    F.aggregate(
                        all_lines, zero, lambda total, x: total + F.when(x["fails"], x["n"]).otherwise(0)
                    ).alias("lost_words"),
                    F.array_join(
                        F.transform(F.filter(all_lines, lambda x: ~x["fails"]), lambda x: x["line"]), "\n"
                    ).alias("clean_text"),
                ),
            ),
        )

    marks = F.lit(False)
    for mark in MARKS:
        marks = marks | F.contains(text, F.lit(mark))
    return let(
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        lambda n_symbols: let(
            (n_symbols > 0) | marks,
            lambda marked: let(
                F.transform(
                    F.split(text, "\n", -1), lambda line: F.struct(line.alias("line"), words_of(line).alias("words"))
                ),
                lambda lines: of_lines(lines, marked, n_symbols),
            ),
        ),
    )


def judge_documents(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_lost_percent: int = 40,
    prefix: str = "",
) -> DataFrame:
    """Add the measures and the verdict of each document to `docs`.

    New columns, each with `prefix`: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    lost_words, clean_text (the lines that pass, in order), base_failed and kept. A null or empty
    text has zero counts and is rejected as too short. Every row gets its own verdict, repeated rows
    the same one; an existing column of a new name is replaced.
    """
    measured = free_name(docs, "_measured")
    # An explode of one element keeps later filters above it, where they would repeat the measuring.
    out = docs.withColumn(measured, F.explode_outer(F.array(_measures(F.coalesce(F.col(text), F.lit(""))))))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words", "clean_text")
    got = {n: F.col(measured)[n] for n in names}
    failed = (got["n_words"] < min_words) | (100 * got["n_repeat_words"] > max_repeat_percent * got["n_words"])
    kept = ~failed & (100 * got["lost_words"] <= max_lost_percent * got["n_words"])
    return out.withColumns(
        {f"{prefix}{n}": c for n, c in got.items()} | {f"{prefix}base_failed": failed, f"{prefix}kept": kept}
    ).drop(measured)


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed, in the columns of `docs`.

    `n_chars`, where present, is set to the new length.
    """
    judged = judge_documents(docs, prefix="__judged_")
    kept = judged.where("__judged_kept").withColumn("text", F.col("__judged_clean_text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the keep-or-reject verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )
