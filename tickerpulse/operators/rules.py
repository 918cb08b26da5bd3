"""Rule-based valence scoring (Hutto and Gilbert, ICWSM 2014) as a Spark job.

Each text becomes one row per word carrying, besides the word, its three
predecessors and the text-wide facts the rules need (whether the whole text is
shouted, where its first 'but' is) -- all taken from the text's own word array
inside its row, so no window or extra shuffle is needed and the text itself is
never copied per word. Words and predecessors are looked up (lower-cased) in
the lexicon with broadcast joins. On top of the lexicon valence ``v`` of a
word:

* capitals: an all-caps word in a text that is not all caps adds
  ``C_INCR`` to ``|v|``;
* degree words: each of the three previous words that is a booster (and not
  itself in the lexicon) moves ``v`` away from zero by ``B_INCR`` (towards it
  for weakening words), and by ``C_INCR`` more if it is shouted, scaled by 1,
  0.95 and 0.9 with distance; degree words have no valence of their own;
* negation: each negation among the three previous words (not itself in the
  lexicon) multiplies ``v`` by ``N_SCALAR``, and so does "least"; "never so"
  strengthens instead and "without doubt" does nothing;
* "no" before a scored word turns that word's valence around and has none itself;
* 'but': words before the first 'but' count half, words after it 1.5 times.

The sum ``s`` over the text is normalised to ``s / sqrt(s * s + 15)`` and
rounded to four decimals. For raw (uncleaned) text, punctuation emphasis can
be added to ``|s|`` first: ``EXCLAIM_INCR`` per '!' (at most four), and for
more than one '?' ``QUESTION_INCR`` each up to ``QUESTION_MAX``; cleaned text
carries no punctuation, so the rule never fires there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.scores import normalise
from tickerpulse.functions.text import words
from tickerpulse.operators.sizing import broadcast_if_small

# Published constants of the method.
B_INCR = 0.293
B_DECR = -0.293
C_INCR = 0.733
N_SCALAR = -0.74
NEVER_SO = 1.25
DISTANCE_SCALE = (1.0, 0.95, 0.9)
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAIM_INCR = 0.292
EXCLAIM_MAX_COUNT = 4
QUESTION_INCR = 0.18
QUESTION_MAX = 0.96

# Degree words that raise intensity (the method's published list, single words).
BOOST_UP = (
    "absolutely amazingly awfully completely considerable considerably decidedly deeply "
    "effing enormous enormously entirely especially exceptional exceptionally extreme "
    "extremely fabulously flipping flippin frackin fracking fricking frickin frigging "
    "friggin fully fuckin fucking fuggin fugging greatly hella highly hugely incredible "
    "incredibly intensely major majorly more most particularly purely quite really "
    "remarkably so substantially thoroughly total totally tremendous tremendously uber "
    "unbelievably unusually utter utterly very"
).split()
# Degree words that lower intensity (the method's published list, single words).
BOOST_DOWN = (
    "almost barely hardly kinda kindof kind-of less little marginal marginally occasional "
    "occasionally partly scarce scarcely slight slightly somewhat sorta sortof sort-of"
).split()
# Negation words (the method's published list).
NEGATIONS = (
    "aint arent cannot cant couldnt darent didnt doesnt ain't aren't can't couldn't "
    "daren't didn't doesn't dont hadnt hasnt havent isnt mightnt mustnt neither don't "
    "hadn't hasn't haven't isn't mightn't mustn't neednt needn't never none nope nor not "
    "nothing nowhere oughtnt shant shouldnt uhuh wasnt werent oughtn't shan't shouldn't "
    "uh-uh wasn't weren't without wont wouldnt won't wouldn't rarely seldom despite"
).split()


def _in(col: Column, values: list[str]) -> Column:
    return col.isin(*values)


def _shouted(tok: Column) -> Column:
    return (tok == F.upper(tok)) & (tok != F.lower(tok))


def _lookup(lexicon: DataFrame, word_col: str, valence_col: str) -> DataFrame:
    return broadcast_if_small(
        lexicon.select(F.col("token").alias(word_col), F.col("valence").cast("double").alias(valence_col))
    )


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


_EDGE_PUNCT = r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$"


def _strip_edges(w: Column) -> Column:
    bare = F.regexp_replace(w, _EDGE_PUNCT, "")
    return F.when(F.length(bare) > 0, bare).otherwise(w)


def punctuation_emphasis(text: Column) -> Column:
    """Extra intensity from '!' and repeated '?' in raw text."""
    bangs = F.least(_count(text, "!"), F.lit(EXCLAIM_MAX_COUNT)) * F.lit(EXCLAIM_INCR)
    marks = _count(text, "?")
    quest = F.when(marks > 1, F.least(marks * F.lit(QUESTION_INCR), F.lit(QUESTION_MAX))).otherwise(F.lit(0.0))
    return bangs + quest


def _degree(word: Column) -> Column:
    return F.when(_in(word, BOOST_UP), B_INCR).otherwise(B_DECR)


def _negation(back: int) -> Column:
    """Factor of the word ``back`` places before; "never so" and "without doubt" do not negate."""
    word = F.col(f"p{back}")
    between = [F.col(f"p{b}") for b in range(1, back)]
    followed = F.lit(False)
    doubted = F.lit(False)
    for other in between:
        followed, doubted = followed | _in(other, ["so", "this"]), doubted | (other == "doubt")
    return (
        F.when((word == "never") & followed, NEVER_SO)
        .when((word == "without") & doubted, 1.0)
        .when(_in(word, NEGATIONS) | word.contains("n't"), N_SCALAR)
        .otherwise(1.0)
    )


def rule_scores(
    texts: DataFrame, key: str, text_col: str, lexicon: DataFrame, punctuation: bool = False
) -> DataFrame:
    """``text_col, s, score``: the rule-based score of every text (0 without lexicon words).

    Each text becomes one header row (carrying the text) and one row per word
    (carrying only ``key`` and the word's context); one aggregation on ``key``
    sums the word valences and takes the text back from the header.
    """
    ws = words(F.col(text_col))
    if punctuation:
        # Raw text: look words up without surrounding punctuation ("good!!" is "good").
        ws = F.transform(ws, _strip_edges)
    low = F.transform(ws, lambda w: F.lower(w))
    caps = F.transform(ws, _shouted)
    staged = texts.select(
        key,
        F.col(text_col).alias("_h"),
        ws.alias("_ws"),
        low.alias("_low"),
        caps.alias("_caps"),
        F.forall(caps, lambda c: c).alias("all_caps"),
        (F.array_position(low, "but") - 1).cast("int").alias("but_at"),
    )

    def ctx(arr: str, i, back: int) -> Column:
        return F.when(i >= back, F.element_at(F.col(arr), i - back + 1))

    body = F.transform(
        F.col("_low"),
        lambda w, i: F.struct(
            F.lit(None).cast("string").alias("h"),
            i.alias("pos"),
            w.alias("low"),
            F.element_at(F.col("_caps"), i + 1).alias("caps"),
            *[ctx("_low", i, b).alias(f"p{b}") for b in (1, 2, 3)],
            *[ctx("_caps", i, b).alias(f"c{b}") for b in (1, 2, 3)],
            F.when(w == "no", F.get(F.col("_low"), i + 1)).alias("after_no"),
        ),
    )
    # The header's lookup words are unique per text, so that a shuffle join spreads the texts.
    own = F.concat(F.lit("\n"), F.col(key).cast("string"))
    head = F.array(
        F.struct(
            F.col("_h").alias("h"),
            F.lit(-1).alias("pos"),
            own.alias("low"),
            F.lit(None).cast("boolean").alias("caps"),
            *[own.alias(f"p{b}") for b in (1, 2, 3)],
            *[F.lit(None).cast("boolean").alias(f"c{b}") for b in (1, 2, 3)],
            own.alias("after_no"),
        )
    )
    rows = staged.select(key, "all_caps", "but_at", F.inline(F.concat(head, body)))
    rows = rows.join(_lookup(lexicon, "low", "v"), "low", "left")
    # Only words with a valence of their own count from here on; degree words have none.
    rows = rows.where((F.col("pos") < 0) | (F.col("v").isNotNull() & ~_in(F.col("low"), BOOST_UP + BOOST_DOWN)))
    for b in (1, 2, 3):
        rows = rows.join(_lookup(lexicon, f"p{b}", f"k{b}"), f"p{b}", "left")
    rows = rows.join(_lookup(lexicon, "after_no", "denied"), "after_no", "left")
    # "no" gives its own valence up to a scored word behind it, which it turns around.
    no_before = (F.col("p1") == "no") | (F.col("p2") == "no") | ((F.col("p3") == "no") & _in(F.col("p1"), ["or", "nor"]))
    turned = F.when(F.col("denied").isNotNull(), 0.0).otherwise(F.col("v"))
    rows = rows.withColumn("v", F.when(no_before, F.col("v") * N_SCALAR).otherwise(turned))

    def signed(valence: Column, amount: Column | float) -> Column:
        return F.when(valence < 0, -F.lit(amount) if isinstance(amount, float) else -amount).otherwise(amount)

    v = F.col("v")
    rows = rows.withColumn("w", v + F.when(F.col("caps") & ~F.col("all_caps"), signed(v, C_INCR)).otherwise(0.0))
    for b, scale in zip((1, 2, 3), DISTANCE_SCALE):
        # Each previous word acts on the valence as the nearer ones have left it, unless it is scored itself.
        acts = F.col(f"p{b}").isNotNull() & F.col(f"k{b}").isNull()
        degree = signed(F.col("w"), _degree(F.col(f"p{b}"))) + F.when(
            F.col(f"c{b}") & ~F.col("all_caps"), signed(F.col("w"), C_INCR)
        ).otherwise(0.0)
        degree = F.when(_in(F.col(f"p{b}"), BOOST_UP + BOOST_DOWN), degree * scale).otherwise(0.0)
        rows = rows.withColumn("w", F.when(acts, (F.col("w") + degree) * _negation(b)).otherwise(F.col("w")))
    least = (F.col("p1") == "least") & F.col("k1").isNull() & ~F.coalesce(_in(F.col("p2"), ["at", "very"]), F.lit(False))
    weighted = F.col("w") * F.when(least, N_SCALAR).otherwise(1.0)
    but = F.col("but_at")
    weighted = (
        F.when(but < 0, weighted)
        .when(F.col("pos") < but, weighted * BUT_BEFORE)
        .when(F.col("pos") > but, weighted * BUT_AFTER)
        .otherwise(weighted)
    )
    scored = rows.withColumn("w", F.when(v.isNotNull(), weighted))
    # Only the header row has a non-null ``h``: a one-element list, collected
    # in a hash-based aggregation.
    sums = scored.groupBy(key).agg(
        F.element_at(F.collect_list("h"), 1).alias(text_col),
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("s"),
    )
    if punctuation:
        s = F.col("s")
        boost = punctuation_emphasis(F.col(text_col))
        sums = sums.withColumn(
            "s", F.when(s > 0, s + boost).when(s < 0, s - boost).otherwise(s)
        )
    return sums.select(text_col, "s", (F.rint(normalise(F.col("s")) * 10000) / 10000).alias("score"))


def score_texts_by_rules(df: DataFrame, key: list[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """``df`` plus the rule-based ``sentiment_score`` of ``text_col``; each distinct text is scored once."""
    texts = df.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    texts = texts.withColumn("_digest", F.unhex(F.sha2(text_col, 256)))
    scores = rule_scores(texts, "_digest", text_col, lexicon).select(text_col, F.col("score").alias("sentiment_score"))
    return df.join(scores, text_col, "left")
