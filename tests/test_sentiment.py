"""Post parsing and lexicon scoring, checked against a plain-Python scorer."""

import math

import pytest

from ticklake.functions.labels import FORUM_BASE_URL
from ticklake.operators import sentiment as S
from ticklake.sources import payloads
from ticklake.sources.tables import read_table


def _tokens(text):
    out = []
    for part in text.split():
        t = part
        while t and not (t[0].isalnum()):
            t = t[1:]
        while t and not (t[-1].isalnum()):
            t = t[:-1]
        if t:
            out.append(t.lower())
    return out


def _score(text, lexicon):
    words = _tokens(text)
    s, hit = 0.0, False
    for i, w in enumerate(words):
        if w not in lexicon:
            continue
        hit = True
        v = lexicon[w]
        if i >= 1 and words[i - 1] in S.BOOSTERS:
            v = v + math.copysign(S.BOOST, v) if v != 0 else v
        if any(j >= 0 and words[j] in S.NEGATIONS for j in (i - 1, i - 2, i - 3)):
            v = v * S.NEGATE
        s += v
    return s / math.sqrt(s * s + S.ALPHA) if hit else 0.0


def test_scores_match_plain_python(spark, sf001):
    flat = payloads.flatten_posts(read_table(spark, sf001, "post_listings"))
    lexicon = read_table(spark, sf001, "sentiment_lexicon")
    lex = {r.token: r.valence for r in lexicon.collect()}
    scores = {(r.coin, r.post_id): r.sentiment for r in S.score_posts(flat, lexicon).collect()}
    posts = flat.collect()
    assert len(scores) == len(posts) > 0
    for p in posts:
        text = (p.title or "") + " " + (p.text or "")
        assert scores[(p.coin, p.post_id)] == pytest.approx(_score(text, lex), abs=1e-12), p.post_id


def test_scoring_rules(spark):
    # Made-up posts exercising boosters, negations, case and punctuation.
    lex = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    posts = spark.createDataFrame(
        [
            ("c", "1", "GOOD!!!", ""),
            ("c", "2", "very good", None),
            ("c", "3", "not very good", ""),
            ("c", "4", "never ever so bad", ""),
            ("c", "5", "nothing here", ""),
            ("c", "6", "(good), bad", ""),
        ],
        "coin string, post_id string, title string, text string",
    )
    got = {r.post_id: r.sentiment for r in S.score_posts(posts, lex).collect()}
    def f(s):
        return s / math.sqrt(s * s + 15)
    assert got["1"] == pytest.approx(f(2.0))
    assert got["2"] == pytest.approx(f(2.293))
    assert got["3"] == pytest.approx(f(2.293 * -0.74))
    assert got["4"] == pytest.approx(f(-2.293 * -0.74))
    assert got["5"] == 0.0
    assert got["6"] == pytest.approx(f(0.0))


def test_flatten_keeps_latest_copy_and_builds_links(spark, sf001):
    listings = read_table(spark, sf001, "post_listings")
    flat = payloads.flatten_posts(listings)
    assert flat.count() == flat.select("coin", "post_id").distinct().count()
    assert flat.filter(~flat.link.startswith(FORUM_BASE_URL)).count() == 0


def test_post_feed_and_trend(spark, sf001):
    listings = read_table(spark, sf001, "post_listings")
    flat = payloads.flatten_posts(listings)
    scores = S.score_posts(flat, read_table(spark, sf001, "sentiment_lexicon"))
    feed = S.post_feed(flat, scores).toPandas()
    assert feed.groupby("coin")["rank"].max().max() <= 5
    long_text = feed[feed["text"].str.len() > 200]
    assert (long_text["excerpt"].str.len() == 203).all()
    assert (feed[feed["text"].str.len() <= 200]["excerpt"] == feed[feed["text"].str.len() <= 200]["text"]).all()
    trend = S.sentiment_trend(flat, scores).toPandas()
    assert len(trend) == flat.count()
    ok = trend.apply(lambda r: r["label"] == ("Positive" if r["sentiment"] > 0.2 else "Negative" if r["sentiment"] < -0.2 else "Neutral"), axis=1)
    assert ok.all()


def _full_score(text, lexicon):
    raw = [t for t in text.split() if _tokens(t)]
    words = [_tokens(t)[0] for t in raw]

    def caps(t):
        letters = "".join(ch for ch in t if ch.isalpha())
        return bool(letters) and letters == letters.upper() and letters != letters.lower()

    mixed = any(caps(t) for t in raw) and any(not caps(t) for t in raw)
    but_at = words.index("but") if "but" in words else -1
    s, hit = 0.0, False
    for i, w in enumerate(words):
        if w not in lexicon:
            continue
        hit = True
        v = lexicon[w]
        sign = (v > 0) - (v < 0)
        if caps(raw[i]) and mixed:
            v += sign * S.CAPS_BOOST
        boost = 0.0
        for k in (1, 2, 3):
            if i - k < 0:
                continue
            b = words[i - k]
            step = S.BOOST if b in S.INTENSIFIERS else -S.BOOST if b in S.DAMPENERS else 0.0
            if step and caps(raw[i - k]) and mixed:
                step += math.copysign(S.CAPS_BOOST, step)
            boost += step * S.DISTANCE_DAMPING[k - 1]
        v += sign * boost
        if any(i - k >= 0 and words[i - k] in S.FULL_NEGATIONS for k in (1, 2, 3)):
            v *= S.NEGATE
        if but_at >= 0:
            v *= S.BEFORE_BUT if i < but_at else S.AFTER_BUT if i > but_at else 1.0
        s += v
    if not hit:
        return 0.0
    bang = min(text.count("!"), 4)
    ask = text.count("?")
    emphasis = bang * S.EXCLAMATION + (S.QUESTION_CAP if ask > 3 else ask * S.QUESTION if ask > 1 else 0.0)
    s = s + emphasis if s > 0 else s - emphasis if s < 0 else s
    return s / math.sqrt(s * s + S.ALPHA)


def test_full_rule_set_matches_plain_python(spark, sf001):
    lexicon = read_table(spark, sf001, "sentiment_lexicon")
    lex = {r.token: r.valence for r in lexicon.collect()}
    # Made-up posts exercising capitals, boosters, dampeners, contrast and punctuation.
    made_up = spark.createDataFrame(
        [
            ("c", "1", "This is GREAT but the fees are bad!!", None),
            ("c", "2", "not very good at all??", ""),
            ("c", "3", "EXTREMELY good", "news"),
            ("c", "4", "slightly bad, kind of good?", "meh"),
        ],
        "coin string, post_id string, title string, text string",
    )
    extra = spark.createDataFrame([("great", 3.1), ("good", 1.9), ("bad", -2.5)], "token string, valence double")
    lex_small = {"great": 3.1, "good": 1.9, "bad": -2.5}
    got = {r.post_id: r.sentiment for r in S.score_posts_full(made_up, extra).collect()}
    for r in made_up.collect():
        assert got[r.post_id] == pytest.approx(_full_score(r.title + " " + (r.text or ""), lex_small), abs=1e-12), r.post_id
    flat = payloads.flatten_posts(read_table(spark, sf001, "post_listings"))
    got = {(r.coin, r.post_id): r.sentiment for r in S.score_posts_full(flat, lexicon).collect()}
    for p in flat.collect():
        text = (p.title or "") + " " + (p.text or "")
        assert got[(p.coin, p.post_id)] == pytest.approx(_full_score(text, lex), abs=1e-12), p.post_id


def test_trend_does_not_depend_on_chunks(spark):
    # Made-up posts: ties in time, one post without a time, many posts of one coin.
    rows = [("hot", f"p{i:03d}", 1000 + i // 3 * 50) for i in range(60)] + [("hot", "none", None), ("cold", "x", 5)]
    posts = spark.createDataFrame(rows, "coin string, post_id string, _s long").selectExpr("coin", "post_id", "timestamp_seconds(_s) created")
    scores = posts.selectExpr("coin", "post_id", "0.3D sentiment")
    got = {(r.coin, r.post_id): r.rn for r in S.sentiment_trend(posts, scores, chunk_rows=7).collect()}
    assert got == {("cold", "x"): 1, ("hot", "none"): 1, **{("hot", f"p{i:03d}"): i + 2 for i in range(60)}}


def test_posts_without_words_score_zero(spark):
    posts = spark.createDataFrame([("c", "1", None, None), ("c", "2", "", ""), ("c", "3", "!!", "good")], "coin string, post_id string, title string, text string")
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    got = {r.post_id: r.sentiment for r in S.score_posts(posts, lexicon).collect()}
    assert got == {"1": 0.0, "2": 0.0, "3": pytest.approx(2.0 / math.sqrt(19.0))}


def test_idioms_stand_in_for_their_words(spark):
    # Words, phrases and valences are made up for the test.
    lexicon = spark.createDataFrame([("bad", -2.5), ("bomb", -3.0), ("good", 2.0)], "token string, valence double")
    idioms = spark.createDataFrame([("the bomb", 3.0), ("bad the", 0.0), ("to the moon", 2.0)], "phrase string, valence double")
    texts = ["The bomb", "a bomb", "bad, the bomb", "it goes to the moon", "to the", "plain good"]
    posts = spark.createDataFrame([("btc", str(i), t, "") for i, t in enumerate(texts)], "coin string, post_id string, title string, text string")
    found = {r.post_id: r.sentiment for r in S.score_posts_full(posts, lexicon, idioms=idioms).collect()}
    plain = {r.post_id: r.sentiment for r in S.score_posts_full(posts, lexicon).collect()}
    assert found["0"] > 0.5 > 0 > plain["0"]
    assert found["1"] == plain["1"] < 0 and found["5"] == plain["5"] > 0
    assert found["2"] == 0  # the first of two overlapping idioms counts, and the second word of a phrase has no value of its own
    assert found["3"] > 0 == plain["3"] == found["4"]
