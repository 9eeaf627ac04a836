"""Plain-Python models of the payload flattening rules (json and html.parser
from the standard library), used to check the Spark jobs row by row."""

from __future__ import annotations

import json
from html.parser import HTMLParser

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


class _Items(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.items, self.current = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self.current = []

    def handle_endtag(self, tag):
        if tag == "li" and self.current is not None:
            self.items.append(self.current)
            self.current = None

    def handle_data(self, data):
        if self.current is not None:
            self.current.append(data)


def requirement_map(html):
    if not html:
        return {}
    parser = _Items()
    parser.feed(html)
    out = {}
    for pieces in parser.items:
        text = " ".join(p.strip(WS) for p in pieces if p.strip(WS))
        if ":" in text:
            key, value = text.split(":", 1)
            if key and value.strip(WS):
                out[key.strip(WS)] = value.strip(WS)
    return out


def flatten_details(appid, payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    entry = doc.get(str(appid)) if isinstance(doc, dict) else None
    if not isinstance(entry, dict) or entry.get("success") is not True:
        return None
    d = entry.get("data") or {}
    if str(d.get("type", "")).lower() != "game":
        return None
    pc = d.get("pc_requirements")
    if isinstance(pc, dict):
        lo, hi = pc.get("minimum"), pc.get("recommended")
    elif isinstance(pc, str):
        lo = hi = pc
    else:
        lo = hi = None

    def text(v):
        return "N/A" if v is None else str(v)

    def joined(v):
        return "N/A" if v is None else ", ".join(v)

    po = d.get("price_overview")
    return {
        "name": text(d.get("name")),
        "price": "Free" if po is None else po.get("final_formatted"),
        "recommendations": text((d.get("recommendations") or {}).get("total")),
        "metacritic": text((d.get("metacritic") or {}).get("score")),
        "developers": joined(d.get("developers")),
        "platforms_windows": bool((d.get("platforms") or {}).get("windows") or False),
        "release_date": text((d.get("release_date") or {}).get("date")),
        "minimum_req": requirement_map(lo),
        "recommended_req": requirement_map(hi),
        "genres": [g.get("description") for g in d.get("genres") or []],
    }


def truthy_success(v):
    if v is True:
        return True
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return v != 0
    return False


def flatten_page(payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return []
    if not isinstance(doc, dict) or not truthy_success(doc.get("success")):
        return []
    rows = []
    for i, r in enumerate(doc.get("reviews") or [], start=1):
        author = r.get("author") or {}
        rows.append((
            i, r.get("recommendationid") or "", author.get("playerid") or "",
            bool(r.get("voted_up") or False), int(author.get("playtime_forever") or 0), r.get("review") or "",
        ))
    return rows
