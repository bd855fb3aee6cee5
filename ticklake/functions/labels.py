"""Column expressions for labels, texts and display strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Forum base URL that post permalinks are relative to.
FORUM_BASE_URL = "https://www.reddit.com"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rsi_signal(rsi: Column | str = "rsi") -> Column:
    """'Overbought' above 70, 'Oversold' below 30, otherwise (null too) 'Neutral'."""
    r = _c(rsi)
    return F.when(r > 70, F.lit("Overbought")).when(r < 30, F.lit("Oversold")).otherwise(F.lit("Neutral"))


def sentiment_label(score: Column | str = "sentiment") -> Column:
    """'Positive' above 0.2, 'Negative' below -0.2, otherwise 'Neutral'."""
    s = _c(score)
    return F.when(s > 0.2, F.lit("Positive")).when(s < -0.2, F.lit("Negative")).otherwise(F.lit("Neutral"))


def post_text(title: Column | str = "title", body: Column | str = "text") -> Column:
    """Title, one space, body; a missing body reads as empty."""
    return F.concat(F.coalesce(_c(title), F.lit("")), F.lit(" "), F.coalesce(_c(body), F.lit("")))


def excerpt(text: Column | str = "text", n: int = 200) -> Column:
    """The text when at most ``n`` code points long, else its first ``n`` and '...'."""
    t = _c(text)
    return F.when(F.length(t) > n, F.concat(F.substring(t, 1, n), F.lit("..."))).otherwise(t)


def clock_time(ts: Column | str = "ts") -> Column:
    """'HH:mm:ss' of a timestamp in the session zone (UTC)."""
    return F.date_format(_c(ts), "HH:mm:ss")


def iso_time(ts: Column | str = "ts") -> Column:
    """ISO-8601 with '+00:00'; six fraction digits only when microseconds are set."""
    t = _c(ts)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(t, "SSSSSS")
    return F.concat(base, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("+00:00"))


def epoch_seconds(ts: Column | str = "ts") -> Column:
    """Seconds since the epoch as a double, fractions kept."""
    return F.unix_micros(_c(ts)) / F.lit(1_000_000.0)


def money(value: Column | str) -> Column:
    """Two decimals with comma thousands separators, ties to even."""
    return F.format_number(_c(value), 2)


def signed_money(value: Column | str) -> Column:
    """'+$1,234.50' for gains, '$-1,234.50' for losses, '$0.00' at zero."""
    v = _c(value)
    return (
        F.when(v > 0, F.concat(F.lit("+$"), money(v)))
        .when(v < 0, F.concat(F.lit("$-"), money(F.abs(v))))
        .otherwise(F.lit("$0.00"))
    )


def decimal_text(value: Column | str, pattern: str) -> Column:
    """A number in a fixed decimal pattern such as '0.00' (no grouping), ties to even."""
    return F.call_function("format_number", _c(value), F.lit(pattern))


def signed_percent(value: Column | str) -> Column:
    """A percentage with a sign and two decimals, such as '+7.50%'."""
    v = _c(value)
    digits = decimal_text(v, "0.00")
    return F.concat(F.when(F.startswith(digits, F.lit("-")), F.lit("")).otherwise(F.lit("+")), digits, F.lit("%"))


def profit_class(pnl: Column | str = "pnl") -> Column:
    v = _c(pnl)
    return F.when(v > 0, F.lit("profit")).when(v < 0, F.lit("loss")).otherwise(F.lit("neutral"))
