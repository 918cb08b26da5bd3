"""Column functions over post text: cashtags, markup, punctuation, emoji, hashtags.

All of them are built-in Spark SQL expressions (regular expressions and
higher-order array functions), so they run inside the JVM with no Python
round trip and keep null in, null out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: Unicode White_Space plus the
# four ASCII separators U+001C..U+001F. Posts are split and collapsed on these.
WHITESPACE_CLASS = (
    r"\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
NOT_WHITESPACE = f"[^{WHITESPACE_CLASS}]"

# A cashtag token: '$' followed by one or more Unicode letters and nothing else.
CASHTAG_TOKEN = r"^\$\p{L}+$"
# A token that carries '$' + letter somewhere but is not a clean cashtag.
CASHTAG_LIKE = r"\$\p{L}"

# Word characters of handles and hashtags: letters, decimal digits, underscore.
TAG_BODY = r"[\p{L}\p{Nd}_]+"
LINK = f"https?://{NOT_WHITESPACE}*"
HANDLE_OR_HASHTAG = f"[@#]{TAG_BODY}"
# Reserved words removed as whole tokens, case-sensitive. The word comes first
# in the pattern so the matcher only checks token boundaries where it occurs.
RESERVED_WORDS = ("RT", "FAV")
_RESERVED = "|".join(RESERVED_WORDS)
RESERVED = (
    f"(?:{_RESERVED})(?!{NOT_WHITESPACE})(?<=(?:^|[{WHITESPACE_CLASS}])(?:{_RESERVED}))"
)
# ASCII punctuation (the 32 marks, '_' included), ASCII digits and whitespace.
PUNCT_DIGIT_SPACE_RUN = f"[!-/:-@\\[-`{{-~0-9{WHITESPACE_CLASS}]+"

_MAX_LEN = 2**31 - 1


def tokens(text: Column) -> Column:
    """Split text on runs of whitespace (empty tokens from leading blanks kept)."""
    return F.split(text, WHITESPACE_RUN, -1)


def words(text: Column) -> Column:
    """Whitespace-separated words of text, without empty strings."""
    return F.filter(tokens(text), lambda w: w != "")


def cashtags(text: Column) -> Column:
    """Upper-cased symbols of the cashtag tokens of ``text``, in order, repeats kept.

    ``'$aapl and $TSLA up'`` gives ``[AAPL, TSLA]``; ``'$AAPL,'``, ``'($AAPL)'``,
    ``'$BRK.B'``, ``'$100'``, ``'$$X'`` and ``'$AAPL🚀'`` give nothing. Null text
    gives null, text without cashtags an empty array.
    """
    tagged = F.filter(tokens(text), lambda w: w.rlike(CASHTAG_TOKEN))
    return F.transform(tagged, lambda w: F.upper(F.substring(w, 2, _MAX_LEN)))


def malformed_cashtags(text: Column) -> Column:
    """Tokens holding '$' + letter that the strict cashtag rule rejects."""
    return F.filter(
        tokens(text), lambda w: w.rlike(CASHTAG_LIKE) & ~w.rlike(CASHTAG_TOKEN)
    )


def remove_markup(
    text: Column,
    links: bool = True,
    handles: bool = True,
    hashtags: bool = True,
    reserved: bool = True,
) -> Column:
    """Remove links, then @handles and #hashtags, then whole RT / FAV tokens.

    Links go first, so handles or hashtags inside a link vanish with it. Each
    class can be switched off. Whitespace is left as it is.
    """
    out = text
    if links:
        out = F.regexp_replace(out, LINK, "")
    marks = ("@" if handles else "") + ("#" if hashtags else "")
    if marks:
        out = F.regexp_replace(out, f"[{marks}]{TAG_BODY}", "")
    if reserved:
        out = F.regexp_replace(out, RESERVED, "")
    return out


def strip_markup(text: Column, **classes: bool) -> Column:
    """:func:`remove_markup`, then whitespace runs made single spaces and trimmed.

    ``'RT @desk buy #stocks https://example.com/p'`` gives ``'buy'``.
    """
    return F.trim(F.regexp_replace(remove_markup(text, **classes), WHITESPACE_RUN, " "))


def strip_punctuation(text: Column) -> Column:
    """Blank ASCII punctuation, '_' and digits; collapse whitespace; trim.

    Letters keep their case and non-ASCII characters stay:
    ``"$AAPL isn't up 5%!! :chart_increasing:"`` gives
    ``'AAPL isn t up chart increasing'``.
    """
    return F.trim(F.regexp_replace(text, PUNCT_DIGIT_SPACE_RUN, " "))


def hashtags(text: Column) -> Column:
    """Lower-cased hashtags (without '#') found anywhere in text, in order."""
    found = F.regexp_extract_all(text, F.lit(f"#({TAG_BODY})"), 1)
    return F.transform(found, lambda h: F.lower(h))


def is_retweet(text: Column) -> Column:
    """True when text starts with 'RT @' exactly."""
    return text.startswith("RT @")
