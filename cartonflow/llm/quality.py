"""Line-first cleaning: drop bad lines, then reject documents that lose too much.

Everything is built from Spark's own functions and works within a row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]+"
PUNCTUATION = r"[\p{P}\p{S}]+"
#: Signs of program text; a line with any of them isn't decoration.
CODE = r"[(){}\[\];]"
#: Signs with blanks around them, as between the entries of a menu.  A run of blanks is only tried from its start.
BETWEEN_ENTRIES = r"(?<![ \t])[ \t]++[-–—·•/|»›>~:]++[ \t]+"
#: One to three words from a capital on, without the end of a sentence or clause.
ENTRY = r"^\s*+(?=.{2,40}$)\p{Lu}[^\s.!?:;,…。！？；：，]*( +[^\s.!?:;,…。！？；：，]+){0,2}\s*$"
#: So many entries in a row are a menu.
MENU = 4
#: Phrases of lines that sites repeat below or above their text; a dot stands for an accented letter in either case.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|licensed under|released under the|terms of (use|service)|privacy policy"
    r"|cookie (policy|settings)|enable javascript|subscribe to our newsletter|powered by wordpress"
    r"|alle rechte vorbehalten|datenschutzerkl.rung|allgemeine gesch.ftsbedingungen|newsletter abonnieren"
    r"|tous droits r.serv.s|mentions l.gales|conditions d.utilisation"
    r"|todos los derechos reservados|pol.tica de privacidad|aviso legal|t.rminos de uso)\b"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use ``value`` several times in ``body`` but compute it once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of three words that occur more than once."""

    def windows(w: Column) -> Column:
        hashed = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
        )
        return F.sort_array(hashed)

    def covered(s: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(s, k)["h"] == F.get(s, other)["h"], F.lit(False))
        twice = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
        places = F.transform(twice, lambda k: F.transform(F.sequence(F.lit(0), F.lit(2)), lambda j: F.get(s, k)["i"] + j))
        return F.size(F.array_distinct(F.flatten(places)))

    return let(words, lambda w: F.when(F.size(w) >= 3, let(windows(w), covered)).otherwise(0))


def is_bad_line(line: Column) -> Column:
    """A line of symbols or other punctuation, a navigation bar or boilerplate.

    ``line`` fails if it has at least one symbol for every three words and
    more than two in all, or if boilerplate phrases make up a sixth of its
    words.  Symbols include the separators of navigation bars.  It also fails
    if more than two signs of any kind make up over half of it, unless it looks like
    program text, or if it consists of three or more short entries with signs between them.
    """
    symbols = F.length(line) - F.length(F.regexp_replace(line, SYMBOLS, ""))
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    count = lambda text: F.size(words_of(text))
    phrases = count(line) - count(F.regexp_replace(line, BOILERPLATE + r"\S*", " "))
    signs = F.length(line) - F.length(F.regexp_replace(line, PUNCTUATION, ""))
    mostly_signs = ~line.rlike(CODE) & (signs > 2) & (signs * 2 > F.length(F.regexp_replace(line, BLANKS, "")))
    entries = F.split(line, BETWEEN_ENTRIES)
    bar = line.rlike(BETWEEN_ENTRIES) & (F.size(entries) >= 3) & F.forall(entries, lambda e: e.rlike(ENTRY))
    return ((symbols > 2) & (symbols * 3 > spaces)) | mostly_signs | bar | (line.rlike(BOILERPLATE) & (phrases * 6 >= count(line)))


def good_lines(lines: Column) -> Column:
    """``lines`` without bad lines and without menus, which are runs of ``MENU`` or more lines of one entry each."""

    def kept(entry: Column) -> Column:
        at = lambda i: F.coalesce(F.get(entry, i), F.lit(False))

        def in_menu(i: Column) -> Column:
            runs = [reduce(and_, [at(i + first + k) for k in range(MENU)]) for first in range(1 - MENU, 1)]
            return at(i) & reduce(or_, runs)

        return F.filter(lines, lambda x, i: ~(in_menu(i) | is_bad_line(x)))

    return let(F.transform(lines, lambda x: x.rlike(ENTRY)), kept)


def verdict(text: Column, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.5) -> Column:
    """A struct of the figures of a text, its ``cleaned`` form and whether it is ``kept``.

    A null text counts as empty.  ``base_failed`` marks texts of fewer than
    ``min_words`` words or with more than the share ``max_repeated`` of their
    words in repeated windows of three.  The other texts are kept unless their
    bad lines hold more than the share ``max_lost`` of their characters.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.split(text, "\n")
    cleaned = F.array_join(good_lines(lines), "\n")

    def figures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def judged(f: Column) -> Column:
        filled = F.filter(lines, lambda x: x.rlike(r"[^ \t-\r]"))
        failed = (f["n_words"] < min_words) | (f["n_repeat_words"] > f["n_words"] * max_repeated)
        return let(
            cleaned,
            lambda c: F.struct(
                f["n_words"].alias("n_words"),
                f["word_chars"].alias("word_chars"),
                (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                f["n_repeat_words"].alias("n_repeat_words"),
                failed.alias("base_failed"),
                (~failed & (F.length(c) >= F.length(text) * (1 - max_lost))).alias("kept"),
                c.alias("cleaned"),
            ),
        )

    return let(let(words_of(text), figures), judged)


def judge_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the fields of ``verdict`` for every row; an empty table gives an empty result.

    Repeated rows are judged one by one, and other columns are ignored.
    """
    return docs.select("doc_id", verdict(F.col("text")).alias("verdict")).select("doc_id", "verdict.*")


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents and with bad lines removed from ``text``; other columns stay."""
    # Exploding the kept verdicts judges each text once; a filter on the verdict would judge it again.
    kept = F.filter(F.array(verdict(F.col("text"))), lambda v: v["kept"])
    judged = docs.select(F.struct("*").alias("row"), F.explode(kept).alias("verdict"))
    return judged.select(*[F.col("verdict.cleaned" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])
