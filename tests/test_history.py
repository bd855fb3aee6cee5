"""History lines: CSV by header name and JSON lines, checked against Python's parsers."""

import csv
import datetime as dt
import io
import json
import math

import pandas as pd

from ticklake.sources.history import parse_history_lines
from ticklake.sources.tables import read_table

NUM = ("price", "market_cap", "vol_24h", "change_24h", "sentiment")


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v.strip()) if v.strip() not in ("",) else None
    except ValueError:
        return None


def _ts(v):
    if not isinstance(v, str) or not v.strip():
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _expected(lines: pd.DataFrame):
    out = []
    for name, g in lines.groupby("file_name"):
        if "/" in name or not (name.endswith(".csv") or name.endswith(".json")):
            continue
        g = g.sort_values("line_no")
        if name.endswith(".csv"):
            header = next(csv.reader([g.iloc[0]["line"]]))
            header = [h.strip() for h in header]
            for r in g.iloc[1:].itertuples():
                if not r.line.strip():
                    continue
                cells = next(csv.reader(io.StringIO(r.line)))
                val = {h: (cells[i] if i < len(cells) and cells[i] != "" else None) for i, h in enumerate(header)}
                out.append((name, r.line_no, val.get("coin"), *[_num(val.get(k)) for k in NUM], _ts(val.get("timestamp"))))
        else:
            for r in g.itertuples():
                if not r.line.strip():
                    continue
                try:
                    obj = json.loads(r.line)
                except ValueError:
                    obj = None
                if not isinstance(obj, dict):
                    obj = {}
                coin = obj.get("coin") if isinstance(obj.get("coin"), str) else None
                nums = [float(obj[k]) if isinstance(obj.get(k), (int, float)) and not isinstance(obj.get(k), bool) else None for k in NUM]
                out.append((name, r.line_no, coin, *nums, _ts(obj.get("timestamp"))))
    return out


def test_history_lines_match_python_parsers(spark, sf001):
    lines = read_table(spark, sf001, "history_lines")
    actual = {(r.file_name, r.line_no): r for r in parse_history_lines(lines).collect()}
    expected = _expected(lines.toPandas())
    assert len(actual) == len(expected)
    mismatches = []
    for e in expected:
        a = actual[(e[0], e[1])]
        got = (a.coin, a.price, a.market_cap, a.vol_24h, a.change_24h, a.sentiment, a.timestamp)
        for x, y in zip(got, e[2:]):
            same = x == y or (x is None and y is None) or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
            if not same:
                mismatches.append((e[0], e[1], got, e[2:]))
                break
    assert not mismatches, mismatches[:5]


def test_odd_history_lines(spark):
    # Made-up file lines: reordered header, quoted cells, short rows, blanks, junk.
    rows = [
        ("a.csv", 1, "price,coin,timestamp"),
        ("a.csv", 2, '"1,5",x,2026-03-01T00:00:00Z'),
        ("a.csv", 3, "2.5,y"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "n/a,z,2026-03-01T00:00:00Z"),
        ("a.csv", 6, "NaN,w,"),
        ("b.json", 1, '{"coin": "j", "price": 3}'),
        ("b.json", 2, ""),
        ("b.json", 3, "{truncated"),
        ("c.txt", 1, "ignored"),
        ("old/d.csv", 1, "coin,price"),
        ("old/d.csv", 2, "q,1"),
        ("e.csv.bak", 1, "coin,price"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    out = {(r.file_name, r.line_no): r for r in parse_history_lines(df).collect()}
    assert sorted(out) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 5), ("a.csv", 6), ("b.json", 1), ("b.json", 3)]
    assert out[("a.csv", 2)].coin == "x" and out[("a.csv", 2)].price is None
    assert out[("a.csv", 3)].price == 2.5 and out[("a.csv", 3)].timestamp is None
    assert out[("a.csv", 5)].price is None
    assert math.isnan(out[("a.csv", 6)].price)
    assert out[("b.json", 1)].price == 3.0
    assert out[("b.json", 3)].coin is None and out[("b.json", 3)].price is None


def test_single_format_readers(spark, tmp_path):
    from ticklake.sources.history import read_history_csv, read_history_dir, read_history_jsonl

    # Made-up history files.
    (tmp_path / "a.csv").write_text("timestamp,coin,price\n2026-03-01T00:00:00Z,x,1.5\n,y,\n")
    (tmp_path / "b.json").write_text('{"coin": "j", "price": 3}\n')
    csv_rows = sorted((r.coin, r.price) for r in read_history_csv(spark, str(tmp_path / "a.csv")).collect())
    json_rows = [(r.coin, r.price) for r in read_history_jsonl(spark, str(tmp_path / "b.json")).collect()]
    assert csv_rows == [("x", 1.5), ("y", None)]
    assert json_rows == [("j", 3.0)]
    assert read_history_dir(spark, str(tmp_path)).count() == 3
