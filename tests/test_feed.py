"""Raw CSV feed: parser against a brute-force Python reading of the same rules, loader restarts."""

import datetime as dt
import re

import pandas as pd
import pytest
from pricewise.schemas import FEED_FILES, FEED_LINES

FIELDS = ["date", "open", "high", "low", "close", "volume", "name"]


def _split(line):
    out, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in out]


def _price(v):
    return float(v) if v is not None and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v) else None


def _volume(v):
    m = re.fullmatch(r"([+-]?\d+)(\.0*)?", v) if v is not None else None
    return int(m.group(1)) if m else None


def _date(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
    except ValueError:
        return None


def brute_force(lines):
    """Typed rows and quarantine rows by reading each file line by line."""
    typed, quarantined = [], []
    for fid, g in lines.groupby("file_id"):
        g = g.sort_values("line_no")
        texts = {int(r.line_no): r.text for r in g.itertuples()}
        if 1 not in texts:
            continue
        header = [h.strip() for h in _split(re.sub(r"\r$", "", texts[1]))]
        header = [h[1:-1].strip() if len(h) >= 2 and h[0] == h[-1] == '"' else h for h in header]
        pos = {c: header.index(c) if c in header else None for c in FIELDS}
        if pos["name"] is None and "Name" in header:
            pos["name"] = header.index("Name")
        for no, text in texts.items():
            if no == 1:
                continue
            clean = text[:-1] if text.endswith("\r") else text
            if clean.strip(" ") == "":
                continue
            fields = _split(clean)
            if len(fields) != len(header):
                quarantined.append((fid, no, text, len(fields), len(header)))
                continue
            val = {c: (fields[p] if p is not None else None) for c, p in pos.items()}
            name = val["name"] if val["name"] != "" else None
            typed.append((fid, no, _date(val["date"]), *[_price(val[c]) for c in ["open", "high", "low", "close"]],
                          _volume(val["volume"]), name))
    return typed, quarantined


# Made-up deliveries exercising every dirty case of the format.
DIRTY = [
    (1, 1, ' date, open, high, low, close, volume, Name \r'),
    (1, 2, '2022-01-03,1.5,2,1,1.75,100,ABCD\r'),
    (1, 3, '2022-02-30,NA,,1,1.0,123.0," ABCD "\r'),
    (1, 4, '2022-13-01,1e3,2,1,-.5,12.5,NA\r'),
    (1, 5, '   '),
    (1, 6, '# rows: 3'),
    (2, 1, 'Name,date,close,open,high,low,volume,source'),
    (2, 2, 'XY,2023-03-01,5,4,6,3,7,feedA'),
    (2, 3, ',2023-03-02,5,4,6,3,,feedA'),
    (3, 1, 'date,close,name,Name'),
    (3, 2, '2023-01-02,9.99,lower,Upper'),
    (4, 2, 'no,header,here'),
]


def _files_and_lines(spark):
    stamp = dt.datetime(2024, 1, 1)
    files = [(1, "x.csv", stamp, 2), (2, "y.csv", stamp + dt.timedelta(hours=1), 1),
             (3, "x.csv", stamp + dt.timedelta(hours=2), 2), (4, "z.csv", stamp + dt.timedelta(hours=3), 1)]
    lines = []
    for fid, name in [(1, "AA"), (2, "BB"), (3, "AA"), (4, "CC")]:
        lines += [(fid, 1, "date,open,high,low,close,volume,name"),
                  (fid, 2, f"2023-01-02,1,2,1,1.5,10,{name}"), (fid, 3, f"2023-01-03,1,2,1,1.6,10,{name}")]
    return spark.createDataFrame(files, FEED_FILES), spark.createDataFrame(lines, FEED_LINES)


def test_brute_force_reader_sanity():
    lines = pd.DataFrame(DIRTY, columns=["file_id", "line_no", "text"])
    typed, quarantined = brute_force(lines)
    assert len(quarantined) == 1 and len(typed) == 6
