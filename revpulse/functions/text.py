"""Column functions that clean and reshape free text.

Every function here returns a Spark ``Column`` built from native expressions
(regular expressions, higher-order array functions), so it runs inside
whole-stage code generation with no Python worker involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character as Python's str.split() sees it: ASCII white space,
# the separators 0x1C-0x1F, NEL and every Unicode space separator. The same
# pattern text is valid in Java regular expressions and in RE2.
WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]"

# English stop words: the list Spark ships with ml.feature.StopWordsRemover,
# in its own order. Callers may pass any other list.
ENGLISH_STOP_WORDS: tuple[str, ...] = tuple(
    """i me my myself we our ours ourselves you your yours yourself yourselves he him his
    himself she her hers herself it its itself they them their theirs themselves what which
    who whom this that these those am is are was were be been being have has had having do
    does did doing a an the and but if or because as until while of at by for with about
    against between into through during before after above below to from up down in out on
    off over under again further then once here there when where why how all any both each
    few more most other some such no nor not only own same so than too very s t can will just
    don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd
    i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
    weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't
    mustn't can't couldn't cannot could here's how's let's ought that's there's what's
    when's where's who's why's would""".split()
)

# Domain words dropped from topic text because they carry praise or blame but
# no subject.
TOPIC_DOMAIN_WORDS: tuple[str, ...] = tuple(
    """good bad excellent poor amazing nice worst best love hate perfect terrible awesome
    waste money worth value price product products quality buy purchase using use used
    really very highly recommend recommended work works working flipkart""".split()
)

# Keyword rules that categorize a product key before any model runs. The first
# rule with a keyword contained in the key wins.
CATEGORY_KEYWORD_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Kitchen_Appliances", ("juicer", "mixer", "grinder")),
    ("Mobile_Accessories", ("charger", "cable", "cover")),
    ("Toys_Kids", ("toy", "kids", "puzzle")),
)


def strip_ws(c: Column) -> Column:
    """Remove white space (as defined by ``WS``) at both ends."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def is_blank(c: Column) -> Column:
    """True when the text is null, empty or white space only."""
    return c.isNull() | ~c.rlike(rf"[^\t\n\x{{0B}}\f\r \x{{1C}}-\x{{1F}}\x{{85}}\p{{Z}}]")


def has_text(c: Column) -> Column:
    """True when the text holds at least one character that is not white space."""
    return F.coalesce(~is_blank(c), F.lit(False))


def ascii_scrub(c: Column) -> Column:
    """Non-ASCII characters become spaces, white-space runs one space, ends trimmed.

    Punctuation, digits and case stay. Null stays null; an all-scrubbed value is ''.
    """
    spaced = F.regexp_replace(c, r"[^\x{00}-\x{7F}]", " ")
    return strip_ws(F.regexp_replace(spaced, rf"{WS}+", " "))


def _tokens(c: Column) -> Column:
    return F.filter(F.split(c, rf"{WS}+"), lambda t: t != "")


def clean_text(c: Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    """Lower-case, delete punctuation, drop stop words, join with single spaces.

    Every character that is not a Unicode letter, digit, underscore or white
    space is deleted (not replaced), so ``don't`` becomes ``dont`` before the
    stop words are checked. An empty result is null.
    """
    kept = F.regexp_replace(F.lower(c), rf"[^\p{{L}}\p{{N}}_\t\n\x{{0B}}\f\r \x{{1C}}-\x{{1F}}\x{{85}}\p{{Z}}]", "")
    words = list(stop_words)
    tokens = F.filter(_tokens(kept), lambda t: ~t.isin(words)) if words else _tokens(kept)
    return F.nullif(F.array_join(tokens, " "), F.lit(""))


def product_key(c: Column) -> Column:
    """Letters-only key of a product name: names that differ only in digits share it."""
    letters = F.regexp_replace(F.lower(c), rf"[^a-z\t\n\x{{0B}}\f\r \x{{1C}}-\x{{1F}}\x{{85}}\p{{Z}}]", "")
    return strip_ws(F.regexp_replace(letters, rf"{WS}+", " "))


def topic_tokens(c: Column, domain_words: Sequence[str] = TOPIC_DOMAIN_WORDS, min_len: int = 3) -> Column:
    """Runs of a-z letters of the lower-cased text, without short tokens and domain words."""
    words = list(domain_words)
    return F.filter(
        F.regexp_extract_all(F.lower(c), F.lit("[a-z]+"), 0),
        lambda t: (F.length(t) >= min_len) & ~t.isin(words),
    )


def topic_text(c: Column, domain_words: Sequence[str] = TOPIC_DOMAIN_WORDS, min_len: int = 3) -> Column:
    """Text for topic terms: letters only, no short tokens or domain words ('' if nothing is left)."""
    return F.array_join(topic_tokens(c, domain_words, min_len), " ")


def display_category(c: Column) -> Column:
    """Readable category name: underscores become spaces, ends trimmed."""
    return strip_ws(F.translate(c, "_", " "))


def joined_text(cols: Sequence[Column], sep: str, max_chars: int | None = None) -> Column:
    """Fields joined by ``sep`` with nulls read as ''; optionally cut to ``max_chars``."""
    out = F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols])
    return F.substring(out, 1, max_chars) if max_chars else out


def all_blank(cols: Sequence[Column]) -> Column:
    """True when every field is null, empty or white space only."""
    out = F.lit(True)
    for c in cols:
        out = out & is_blank(c)
    return out


def keyword_category(c: Column, rules=CATEGORY_KEYWORD_RULES) -> Column:
    """Category of the first rule with a keyword contained in the text, else null."""
    out = None
    for category, words in rules:
        cond = F.lit(False)
        for w in words:
            cond = cond | c.contains(w)
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    return out.otherwise(F.lit(None).cast("string"))
