"""Plain-Python models of the catalog and review text rules, used to check
the Spark expressions row by row. ``ast.literal_eval`` only reads literals;
it never runs code."""

from __future__ import annotations

import ast
import datetime as dt
import re
from decimal import Decimal

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() or 0x1C <= c <= 0x1F)


def strip(s):
    return s.strip(WS)


def price(raw):
    if raw is None:
        return None
    t = strip(raw)
    if t.lower() == "free":
        return Decimal("0.00")
    t = t.replace("$", "")
    if re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", t):
        v = Decimal(t).quantize(Decimal("0.01"))
        return v if v < Decimal("100000000") else None
    return None


def release_date(raw):
    if raw is None:
        return None
    t = strip(raw)
    if re.fullmatch(r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}", t):
        try:
            return dt.datetime.strptime(t, "%b %d, %Y").date()
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        try:
            return dt.date.fromisoformat(t)
        except ValueError:
            return None
    return None


def year_strict(raw):
    if raw is None:
        return None
    if "," in raw:
        d = release_date(raw.replace('"', ""))
        return d.year if d else None
    t = strip(raw)
    return int(t) if re.fullmatch(r"[0-9]{4}", t) else None


def year_loose(raw):
    m = re.search(r"[0-9]{4}", raw or "")
    return int(m.group(0)) if m else None


def popularity(raw):
    if raw is None:
        return None
    t = strip(raw)
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", t):
        v = int(t.split(".")[0])
        return v if v < 2**63 else None
    return None


def tags(raw):
    if raw is None or strip(raw) == "":
        return []
    t = strip(raw)
    if t.startswith("["):
        try:
            v = ast.literal_eval(t)
            if isinstance(v, list) and all(isinstance(x, str) for x in v):
                return [x for x in v if x]
        except (ValueError, SyntaxError):
            pass
    pieces = re.split(r",|\r\n|\n|\r", t.replace("[", "").replace("]", ""))
    out = []
    for p in pieces:
        p = strip(p)
        p = re.sub(r"^['\"]+|['\"]+$", "", p)
        if p:
            out.append(p)
    return out


def requirements(raw):
    if raw is None or strip(raw) == "":
        return None
    try:
        v = ast.literal_eval(strip(raw))
    except (ValueError, SyntaxError):
        return None
    if not isinstance(v, dict) or not v:
        return None
    if not all(isinstance(k, str) and isinstance(x, str) for k, x in v.items()):
        return None
    return v


WHITE_SPACE = "".join(
    chr(c)
    for c in list(range(0x09, 0x0E)) + [0x20, 0x85, 0xA0, 0x1680] + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000] + list(range(0x1C, 0x20))
)


def strip_markup(text):
    t = re.sub(r"\[/?[A-Za-z0-9]+\]", "", text or "")
    t = re.sub(f"[{re.escape(WHITE_SPACE)}]+", " ", t)
    return t.strip(" ")


def meaningless(text):
    if len(text) <= 5:
        return True
    if not any(ch.isalpha() or ch.isdigit() or ch.isnumeric() for ch in text):
        return True
    return re.fullmatch(r"(.+?)\1{3,}", text, flags=re.S) is not None


def mask(text):
    cut = (text or "")[:500]
    noisy = (
        re.search("[\U0001F300-\U0001F64F\U0001F680-\U0001F6FF]", cut) is not None
        or re.search(r"([^\n])\1{10}", cut) is not None
        or re.search(r"[.\-_=+*#@]{10}", cut) is not None
        or "          " in cut
    )
    return ("[内容已过滤]" if noisy else cut), noisy


def vote(raw):
    return raw is not None and strip(raw).lower() == "true"


def playtime(raw):
    if raw is None or strip(raw) == "":
        return 0
    t = strip(raw)
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    return None
