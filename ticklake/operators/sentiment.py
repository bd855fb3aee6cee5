"""Lexicon sentiment of forum posts and the views built on it.

Scoring follows the lexicon-and-rules approach of Hutto and Gilbert (ICWSM
2014) in a reduced form: word valences from a lexicon table, a booster word
just before a word pushes its valence away from zero, a negation among the
three words before it flips and damps it, and the sum ``s`` is normalised to
``s / sqrt(s^2 + alpha)``.

Tokenising happens in array expressions inside each row; tokens then meet
the lexicon in a join (a broadcast, the lexicon being small), and per-post
sums come from an aggregate on the key that posts are already grouped by.  No
Python runs per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.labels import excerpt, post_text, sentiment_label
from ticklake.operators import series

#: Words that strengthen the next word.
BOOSTERS = ("very", "really", "extremely", "so", "super")
#: Words that negate a word up to three positions after them.
NEGATIONS = ("not", "no", "never", "isn't", "don't", "can't", "won't", "hardly")
#: How far a booster moves a valence away from zero.
BOOST = 0.293
#: Factor applied to a negated valence.
NEGATE = -0.74
#: Normalisation constant of the compound score.
ALPHA = 15.0

_SPLIT = r"(?U)[\s\x{1C}-\x{1F}]+"
_EDGES = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def tokens(text: Column) -> Column:
    """White-space split, edge punctuation stripped, lower-cased, empties dropped."""
    parts = F.split(text, _SPLIT)
    cleaned = F.transform(parts, lambda t: F.lower(F.regexp_replace(t, _EDGES, "")))
    return F.filter(cleaned, lambda t: t != "")


def _context(words: Column) -> Column:
    """Per token: the token, whether a booster precedes it, whether a negation is near."""
    booster = F.transform(words, lambda x, i: F.coalesce(F.get(words, i - 1).isin(*BOOSTERS), F.lit(False)))
    negated = F.transform(
        words,
        lambda x, i: F.coalesce(F.get(words, i - 1).isin(*NEGATIONS), F.lit(False))
        | F.coalesce(F.get(words, i - 2).isin(*NEGATIONS), F.lit(False))
        | F.coalesce(F.get(words, i - 3).isin(*NEGATIONS), F.lit(False)),
    )
    return F.arrays_zip(words.alias("token"), booster.alias("boosted"), negated.alias("negated"))


def score_posts(posts: DataFrame, lexicon: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Compound sentiment in (-1, 1) of title + ' ' + text per (coin, post_id); 0.0 without matches."""
    words = posts.select("coin", "post_id", tokens(post_text("title", "text")).alias("_w"))
    hits = words.select("coin", "post_id", F.explode_outer(_context(F.col("_w"))).alias("_t")).select(
        "coin", "post_id", "_t.token", "_t.boosted", "_t.negated"
    )
    v = F.col("valence")
    boosted = F.when(F.col("boosted"), v + F.signum(v) * F.lit(BOOST)).otherwise(v)
    contribution = F.when(F.col("negated"), boosted * F.lit(NEGATE)).otherwise(boosted)
    sums = (
        hits.join(lexicon.select("token", "valence"), "token", "left")
        .groupBy("coin", "post_id")
        .agg(F.sum(contribution).alias("_s"))
    )
    s = F.col("_s")
    return sums.select(
        "coin", "post_id", F.when(s.isNull(), F.lit(0.0)).otherwise(s / F.sqrt(s * s + F.lit(alpha))).alias("sentiment")
    )


def _newest_first():
    return [F.desc("created"), F.asc("post_id")]


def coin_sentiment(occurrences: DataFrame, flat: DataFrame, scores: DataFrame, listings: DataFrame, n: int = 5) -> DataFrame:
    """Mean score of the newest ``n`` posts each (coin, cycle) search returned; 0.0 without posts."""
    listed = occurrences.select("coin", "cycle_ts", "post_id").distinct()
    info = flat.select("coin", "post_id", "created").join(scores, ["coin", "post_id"])
    w = Window.partitionBy("coin", "cycle_ts").orderBy(*_newest_first())
    top = (
        listed.join(info, ["coin", "post_id"])
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= n)
        .groupBy("coin", "cycle_ts")
        .agg(F.avg("sentiment").alias("_m"), F.count(F.lit(1)).alias("_n"))
    )
    cycles = listings.select("coin", "cycle_ts").distinct()
    return cycles.join(top, ["coin", "cycle_ts"], "left").select(
        "coin",
        "cycle_ts",
        F.coalesce("_m", F.lit(0.0)).alias("sentiment"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("n_posts"),
    )


def sentiment_trend(flat: DataFrame, scores: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each coin's scored posts in time order (unsmoothed) with a label; posts without a time come first.

    Posts are numbered in chunks of about ``chunk_rows``, so no task holds all
    posts of a much discussed coin.
    """
    time = F.coalesce("created", F.lit("0001-01-01 00:00:00").cast("timestamp"))
    posts = flat.select("coin", "post_id", "created", time.alias("timestamp")).join(scores, ["coin", "post_id"])
    numbered = series.numbered_series(posts, chunk_rows=chunk_rows, order=("timestamp", "post_id"))
    return series.finish(numbered).select(
        "coin",
        F.col("n").cast("int").alias("rn"),
        "post_id",
        "created",
        "sentiment",
        sentiment_label("sentiment").alias("label"),
    )


def post_feed(flat: DataFrame, scores: DataFrame, n: int = 5) -> DataFrame:
    """Per coin its ``n`` newest posts with score, label and a 200-character excerpt."""
    w = Window.partitionBy("coin").orderBy(*_newest_first())
    top = flat.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return top.join(scores, ["coin", "post_id"]).select(
        "coin",
        F.col("rank").cast("int").alias("rank"),
        "post_id",
        "title",
        "text",
        "link",
        "created",
        "sentiment",
        sentiment_label("sentiment").alias("label"),
        excerpt("text").alias("excerpt"),
    )


# ---------------------------------------------------------------- full rule set

#: Words that raise the intensity of a following sentiment word.
INTENSIFIERS = (
    "absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly", "deeply", "enormously",
    "entirely", "especially", "exceptionally", "extremely", "fabulously", "greatly", "highly", "hugely",
    "incredibly", "intensely", "majorly", "more", "most", "particularly", "purely", "quite", "really",
    "remarkably", "so", "substantially", "super", "thoroughly", "totally", "tremendously", "truly",
    "unbelievably", "utterly", "very",
)
#: Words that lower the intensity of a following sentiment word.
DAMPENERS = (
    "almost", "barely", "hardly", "less", "little", "marginally", "occasionally", "partly", "scarcely",
    "slightly", "somewhat", "sort", "kind",
)
#: Negation words for the full rule set.
FULL_NEGATIONS = (
    "aint", "ain't", "cannot", "can't", "cant", "couldn't", "didn't", "doesn't", "don't", "dont", "hadn't",
    "hasn't", "haven't", "isn't", "isnt", "never", "no", "nobody", "none", "nope", "nor", "not", "nothing",
    "nowhere", "shouldn't", "wasn't", "weren't", "without", "won't", "wont", "wouldn't",
)
#: Extra emphasis of an all-caps word in mixed-case text.
CAPS_BOOST = 0.733
#: Damping of a booster by its distance (1, 2 or 3 words back).
DISTANCE_DAMPING = (1.0, 0.95, 0.9)
#: Weights of sentiment before and after a contrasting "but".
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
#: Emphasis per exclamation mark (at most four count).
EXCLAMATION = 0.292
#: Emphasis per question mark when there are two or three; capped beyond.
QUESTION, QUESTION_CAP = 0.18, 0.96


def _is_caps(word: Column) -> Column:
    letters = F.regexp_replace(word, r"[^\p{L}]", "")
    return (F.length(letters) > 0) & (letters == F.upper(letters)) & (letters != F.lower(letters))


def idiom_places(words: DataFrame, idioms: DataFrame) -> DataFrame:
    """Where idioms stand in word lists: for each, its valence at its first word and null at its others.

    ``words`` has the columns coin, post_id and ``_w`` (lower-case words),
    ``idioms`` phrase and valence.  A phrase is looked up by its first word
    and then compared whole.  Where idioms overlap, the longest that covers a
    word says what it is worth, of equally long ones the first in the text.
    """
    known = idioms.select(F.split(F.lower(F.trim("phrase")), r"\s+").alias("_p"), "valence").where("valence is not null")
    at = words.select("coin", "post_id", "_w", F.posexplode("_w").alias("_i", "_first"))
    size = F.size("_p")
    found = at.join(known, F.col("_first") == F.get("_p", F.lit(0))).where(F.slice("_w", F.col("_i") + 1, size) == F.col("_p"))
    covered = found.select("coin", "post_id", "_i", "valence", size.alias("_n"), F.explode(F.sequence(F.col("_i"), F.col("_i") + size - 1)).alias("at"))
    best = F.min(F.struct((-F.col("_n")).alias("n"), F.col("_i").alias("i"), "valence")).alias("_b")
    return covered.groupBy("coin", "post_id", "at").agg(best).select(
        "coin", "post_id", "at", F.when(F.col("at") == F.col("_b.i"), F.col("_b.valence")).alias("idiom")
    )


def score_posts_full(posts: DataFrame, lexicon: DataFrame, alpha: float = ALPHA, idioms: DataFrame | None = None) -> DataFrame:
    """Compound valence in (-1, 1) with caps, boosters, negation, contrast and punctuation rules.

    Per word: its lexicon valence, plus ``CAPS_BOOST`` away from zero when the
    word is in capitals within mixed-case text; each of the three preceding
    words that is an intensifier (dampener) moves it away from (towards)
    zero by ``BOOST`` damped by distance; a negation among them multiplies
    it by ``NEGATE``.  Words before the first "but" weigh ``BEFORE_BUT``,
    words after it ``AFTER_BUT``.  Exclamation and question marks add
    emphasis in the direction of the sum, which is then normalised.

    ``idioms`` (phrase, valence) may name phrases that mean something else than
    their words: a phrase's valence stands in for that of all its words.
    """
    text = post_text("title", "text")
    raw = F.filter(F.split(text, _SPLIT), lambda t: F.regexp_replace(t, _EDGES, "") != "")
    base = posts.select(
        "coin",
        "post_id",
        raw.alias("_raw"),
        F.transform(raw, lambda t: F.lower(F.regexp_replace(t, _EDGES, ""))).alias("_w"),
        F.least(F.size(F.split(text, "!")) - 1, F.lit(4)).alias("_bang"),
        (F.size(F.split(text, r"\?")) - 1).alias("_ask"),
    ).withColumn("_mixed", F.exists("_raw", _is_caps) & F.exists("_raw", lambda t: ~_is_caps(t)))
    words, raws = F.col("_w"), F.col("_raw")
    but_at = F.array_position(words, F.lit("but"))

    def booster(i, k):
        w = F.get(words, i - k)
        caps = F.coalesce(_is_caps(F.get(raws, i - k)), F.lit(False)) & F.col("_mixed")
        step = F.when(w.isin(*INTENSIFIERS), F.lit(BOOST)).when(w.isin(*DAMPENERS), F.lit(-BOOST)).otherwise(F.lit(0.0))
        step = F.when((step != 0) & caps, step + F.signum(step) * F.lit(CAPS_BOOST)).otherwise(step)
        return F.coalesce(step, F.lit(0.0)) * F.lit(DISTANCE_DAMPING[k - 1])

    ctx = F.arrays_zip(
        words.alias("token"),
        F.transform(raws, lambda r: F.coalesce(_is_caps(r), F.lit(False))).alias("caps"),
        F.transform(words, lambda x, i: booster(i, 1) + booster(i, 2) + booster(i, 3)).alias("boost"),
        F.transform(
            words,
            lambda x, i: F.coalesce(F.get(words, i - 1).isin(*FULL_NEGATIONS), F.lit(False))
            | F.coalesce(F.get(words, i - 2).isin(*FULL_NEGATIONS), F.lit(False))
            | F.coalesce(F.get(words, i - 3).isin(*FULL_NEGATIONS), F.lit(False)),
        ).alias("negated"),
        F.transform(
            words,
            lambda x, i: F.when(but_at == 0, F.lit(1.0)).when(i + 1 < but_at, F.lit(BEFORE_BUT)).when(i + 1 > but_at, F.lit(AFTER_BUT)).otherwise(F.lit(1.0)),
        ).alias("contrast"),
    )
    hits = base.select("coin", "post_id", "_mixed", F.posexplode(ctx).alias("at", "_t")).select(
        "coin", "post_id", "_mixed", "at", "_t.*"
    )
    v = F.col("valence")
    sign = F.signum(v)
    v = F.when(F.col("caps") & F.col("_mixed"), v + sign * F.lit(CAPS_BOOST)).otherwise(v)
    v = v + sign * F.col("boost")
    v = F.when(F.col("negated"), v * F.lit(NEGATE)).otherwise(v)
    v = v * F.col("contrast")
    valued = hits.join(lexicon.select("token", "valence"), "token", "inner" if idioms is None else "left")
    if idioms is not None:
        phrases = idiom_places(base, idioms).withColumn("_idiom", F.lit(True))
        valued = valued.join(phrases, ["coin", "post_id", "at"], "left").withColumn("valence", F.when(F.col("_idiom"), F.col("idiom")).otherwise(F.col("valence")))
    sums = valued.where("valence is not null").groupBy("coin", "post_id").agg(F.sum(v).alias("_s"))
    ask = F.col("_ask")
    emphasis = F.col("_bang") * F.lit(EXCLAMATION) + F.when(ask > 3, F.lit(QUESTION_CAP)).when(ask > 1, ask * F.lit(QUESTION)).otherwise(F.lit(0.0))
    s = F.col("_s")
    s = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s)
    return (
        base.select("coin", "post_id", "_bang", "_ask")
        .join(sums, ["coin", "post_id"], "left")
        .select(
            "coin",
            "post_id",
            F.when(F.col("_s").isNull(), F.lit(0.0)).otherwise(s / F.sqrt(s * s + F.lit(alpha))).alias("sentiment"),
        )
    )
