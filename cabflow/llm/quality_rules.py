"""Quality rules: clean each document line by line, then reject documents that lose too much.

A line fails when it shouts, when it is made of symbols or table cells, when
it is a boilerplate phrase or one of many menu entries in a row, or when it is a
long run without any closing mark.  Failing lines are removed.  A document is rejected when too
many of its words went with them, when it is very short, or when it repeats
itself.  All rules are built-in Spark functions over one row, so nothing is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.text import WORD_PATTERN, read_documents, trimmed, with_computed, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is rejected when its failing lines hold more than this share of its words.
MAX_LOST_SHARE = 0.3

SYMBOLS = "[#*$%&|<>]"
#: Symbols, or doubled ! and ?, per word from which a line counts as noise.
MAX_SYMBOLS_PER_WORD = 0.2
SHOUTS = "[!?]{2,}"
#: Longer lines (in characters) need a mark somewhere, except in scripts that are written without.
MAX_CHARS_WITHOUT_MARK = 250
MARKS = "[.!?:;,\"'’”»…。！？،؟۔।։።፣፤፧།။។]|[\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}\\p{IsTibetan}]"
#: Phrases of site furniture; they fail a line of at most so many characters.
MAX_BOILERPLATE_CHARS = 200
BOILERPLATE = (
    "(?i)\\b(accept|use[sd]?) (all )?cookies\\b|\\benable javascript\\b|\\bterms of (use|service)\\b"
    "|\\bprivacy policy\\b|\\ball rights reserved\\b|\\blorem ipsum\\b"
)
#: Starts of navigation; a longer line (in characters) that begins like this is prose.
MAX_NAVIGATION_CHARS = 40
NAVIGATION = "(?i)^(home|menu|skip to (main )?content|back to top|read more|share this|log ?in|sign (in|up)|subscribe)\\b"
#: So many lines in a row, blank ones aside, of one to three words without digits or marks are a menu.
#: Verse has such lines as well.  But in a menu at least every other one is a single word, or goes on
#: with capitals or short words only, as in "About Us".
MENU_LINES = 8
_LETTER = r"[\p{L}\p{M}&'’/-]"
_LINE_END = r"[ \t\r]*+(?:\n\s*+|\z)"
_ENTRY = rf"{_LETTER}++(?: {_LETTER}++){{0,2}}+"
_TITLE = rf"{_LETTER}++(?: (?:\p{{Lu}}{_LETTER}*+|{_LETTER}{{1,3}}+(?!{_LETTER}))){{0,2}}+"
#: Matches a menu line by line: at its first lines by looking ahead, then from where the last match ended.
MENU = (rf"(?:(?<![^\n])(?=[ \t]*+(?:{_ENTRY}{_LINE_END}){{{MENU_LINES}}})"
        rf"(?=[ \t]*+(?:(?:{_ENTRY}{_LINE_END})??{_TITLE}{_LINE_END}){{{MENU_LINES // 2}}})|\G(?!^))"
        rf"([ \t]*+{_ENTRY})({_LINE_END})")


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text counts as empty.  Columns of these names are replaced.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once.  The window hashes are sorted with their positions in the
    low bits.  Windows beside an equal neighbour are candidates, their whole
    hashes decide, and each adds the words that the one before has not covered.
    """
    split = with_computed(df, _words=words(F.col(text)))
    windows = F.transform(F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
                          lambda x, i: F.xxhash64(x, F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = with_computed(split, _windows=windows, _bits=F.coalesce(F.length(F.bin(F.size("_words"))), F.lit(1)))
    is_repeated = "size(array_distinct(_windows)) < size(_windows)"
    ordered = with_computed(hashed, _order=F.expr(
        f"sort_array(transform(if({is_repeated}, _windows, array()), (h, i) -> shiftleft(h, _bits) | i))"))
    beside = with_computed(ordered, _twice=F.expr("""
        array_sort(transform(
          filter(_order, (x, i) -> shiftright(x, _bits) <=> shiftright(get(_order, i - 1), _bits)
                                OR shiftright(x, _bits) <=> shiftright(get(_order, i + 1), _bits)),
          x -> named_struct('h', get(_windows, int(x & (shiftleft(1L, _bits) - 1))),
                            'at', int(x & (shiftleft(1L, _bits) - 1)))))"""))
    repeated = F.expr("""
        aggregate(
          array_sort(transform(
            filter(_twice, (x, i) -> x.h <=> get(_twice, i - 1).h OR x.h <=> get(_twice, i + 1).h), x -> x.at)),
          named_struct('n', 0L, 'last', -3),
          (a, at) -> named_struct('n', a.n + least(3, at - a.last), 'last', at), a -> a.n)""")
    body = F.coalesce(F.col(text), F.lit(""))
    lines = with_computed(beside, _lines=F.filter(F.split(body, "\n"), lambda x: trimmed(x) != ""))
    return with_computed(
        lines,
        n_words=F.size("_words").cast("bigint"),
        word_chars=F.length(F.array_join("_words", "")).cast("bigint"),
        n_symbols=_count(body, SYMBOLS),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        n_repeat_words=repeated,
    ).drop("_words", "_lines", "_windows", "_bits", "_order", "_twice")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def passes_line_rules(line: Column) -> Column:
    """Whether a line stays; blank lines always do.

    The words are only counted in lines that hold symbols or shouts at all.
    """
    noisy = line.rlike(f"{SYMBOLS}|{SHOUTS}") & (
        _count(line, f"{SYMBOLS}|{SHOUTS}") > _count(line, WORD_PATTERN) * MAX_SYMBOLS_PER_WORD)
    boilerplate = ((F.length(line) <= MAX_BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)) | (
        (F.length(line) <= MAX_NAVIGATION_CHARS) & line.rlike(NAVIGATION))
    endless = (F.length(line) > MAX_CHARS_WITHOUT_MARK) & ~line.rlike(MARKS)
    return ~(noisy | endless | boilerplate)


def quality_verdicts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures, ``clean_text``, ``base_failed`` and ``kept``.

    ``clean_text`` is the text without its failing lines (null stays null).
    Null, empty and short texts fail.
    """
    # Menu entries get the symbols of table cells, which the line rules remove.
    n, lines = F.col("n_words"), F.split(F.regexp_replace(text, F.lit(MENU), F.lit("||$1||$2")), "\n")
    removed = F.coalesce(F.array_join(F.filter(lines, lambda x: ~passes_line_rules(x)), "\n"), F.lit(""))
    judged = with_computed(
        text_measures(docs, text), _lost=_count(removed, WORD_PATTERN),
        base_failed=(n < MIN_WORDS) | (F.col("n_repeat_words") * 100 > n * MAX_REPEATED_PERCENT))
    return (
        judged.withColumn("kept", ~F.col("base_failed") & (F.col("_lost") <= n * MAX_LOST_SHARE))
        .withColumn("clean_text", F.array_join(F.filter(lines, passes_line_rules), "\n"))
        .drop("_lost")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The accepted documents with their cleaned texts, in the columns of ``docs``."""
    kept = quality_verdicts(docs).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast(dict(docs.dtypes).get("n_chars", "bigint"))}
    return kept.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict for every document."""
    return quality_verdicts(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
