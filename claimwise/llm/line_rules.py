"""Rule-based cleaning that looks at lines first and at whole documents second.

Lines that are navigation, boilerplate, symbols or unfinished fragments are
removed; a document that loses too much of its text that way is rejected.
Documents that are too short or mostly repeat themselves fail before that.
Everything is a Spark SQL expression over the row, so a document is cleaned
in the scan that reads it, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
# Largest share of words, in percent, that may stand in repeated windows.
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
# Largest share of words, in percent, that may stand in removed lines.
MAX_REMOVED_PERCENT = 50
# A line without closing punctuation is a fragment if it has fewer characters than this.
FRAGMENT_CHARS = 40

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text",
)

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
# Phrases of notices that web templates repeat on every page (case does not matter).
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "lorem ipsum", "sign up for our newsletter", "click here to",
)


def without_spaces(text: Column) -> Column:
    """The text without blanks and ASCII line or page breaks."""
    return F.regexp_replace(text, _SPACE + "+", "")


def split_words(text: Column) -> Column:
    """Maximal runs of characters other than blanks and ASCII line or page breaks."""
    return F.array_remove(F.split(text, _SPACE + "+"), "")


def _repeated_words(codes: Column) -> Column:
    """How many words stand in a window of three that occurs twice or more in the text.

    ``codes`` has a hash per word.  Most texts repeat no window, which a set of
    the windows shows at once.  In the others, windows are sorted with their
    positions, so equal ones become neighbours; their positions then cover up
    to three words each, less what the window before covers already.
    """
    last = F.size(codes) - REPEAT_WINDOW

    def positions(ordered: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.get(ordered, i)["key"] == F.get(ordered, j)["key"]

        # Beyond either end there is no neighbour: the comparison is NULL, which a filter takes for false.
        found = F.filter(F.sequence(F.lit(0), last), lambda i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(found, lambda i: F.get(ordered, i)["at"]))

    def covered(found: Column) -> Column:
        start = F.struct(F.lit(-REPEAT_WINDOW).alias("at"), F.lit(0).alias("n"))
        return F.aggregate(
            found, start,
            lambda seen, at: F.struct(at.alias("at"), (seen["n"] + F.least(F.lit(REPEAT_WINDOW), at - seen["at"])).alias("n")),
            lambda seen: seen["n"],
        )

    def count(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        # A transform over one element names the sorted array, so that it is built once.
        several = F.get(F.transform(F.array(placed), lambda ordered: covered(positions(ordered))), F.lit(0))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(several)

    keys = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(REPEAT_WINDOW)])
    )
    return F.when(last < 1, F.lit(0)).otherwise(F.get(F.transform(F.array(keys), count), F.lit(0)))


def bad_line(line: Column, lowered: Column) -> Column:
    """Whether a line is navigation, symbol-laden, shouted, an unfinished fragment or boilerplate."""
    words = F.regexp_count(line, F.lit(_WORD))
    marks = F.regexp_count(line, F.lit(_SYMBOL))
    shouts = F.regexp_count(line, F.lit("!!"))
    marked = line.rlike(_SYMBOL + "|!!") & (
        line.rlike(r"\|.*\|") | (3 * marks > words) | (3 * shouts > words)
    )
    fragment = (F.length(line) < FRAGMENT_CHARS) & ~line.rlike(r"[.!?:;\"')\]…”»。]" + _SPACE + "*$")
    notice = lowered.contains(BOILERPLATE[0])
    for phrase in BOILERPLATE[1:]:
        notice = notice | lowered.contains(phrase)
    return marked | fragment | notice


def apply_line_rules(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row and column of ``documents`` with the measures below, the verdict and the cleaned text.

    Measures: ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in windows of three found twice or more).
    ``base_failed`` marks texts that are too short or too repetitive; ``kept``
    is false for them and for texts of which bad lines hold more than half of
    the words; ``clean_text`` is the text without its bad lines.  A NULL text
    counts as empty and fails.  Columns of these names in the input are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = documents.withColumn("_words", split_words(text)).withColumns({
        "_codes": F.transform("_words", lambda w: F.xxhash64(w)),
        "_lines": F.split(text, "\n"),
    }).withColumns({
        "_filled": F.filter("_lines", lambda x: x.rlike(_WORD)),
        "_good": F.filter(
            F.zip_with("_lines", F.split(F.lower(text), "\n"), lambda x, low: F.when(~bad_line(x, low), x)),
            lambda x: x.isNotNull(),
        ),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(without_spaces(text)).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("long"),
        "n_dup_lines": (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_codes")).cast("long"),
        "clean_text": F.array_join("_good", "\n"),
    })
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    removed = F.col("word_chars") - F.length(without_spaces(F.col("clean_text")))
    out = out.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (100 * removed <= MAX_REMOVED_PERCENT * F.col("word_chars"))
    )
    # A generator of one row: a later filter on the verdict stays above it, so nothing is computed twice.
    others = [c for c in documents.columns if c not in MEASURES]
    return out.select(*others, F.inline(F.array(F.struct(*MEASURES))))
