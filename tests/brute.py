"""Plain-Python statements of the catalogue rules, one request at a time, for tests.

Nothing here is fast or distributed: it reads whole tables into lists and walks
the request log in receipt order, which is exactly what the Spark jobs must be
equivalent to.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq

TEXT = ("title", "author", "summary", "genre")
PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct(table):
    seen, out = set(), []
    for r in table:
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def parse(body):
    if body is None:
        return False, None

    def no_constants(name):
        raise ValueError(name)

    try:
        return True, json.loads(body, parse_float=Decimal, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return False, None


def is_text(v):
    return v is None or isinstance(v, str)


def book_status(body):
    ok, v = parse(body)
    if not ok or not isinstance(v, dict):
        return "malformed", None
    if "title" not in v or "author" not in v:
        return "missing_field", None
    if any(k in v and not is_text(v[k]) for k in TEXT):
        return "bad_value", None
    return "ok", (v["title"], v["author"], v.get("summary", ""), v.get("genre", ""))


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, str) and PLAIN.fullmatch(v):
        return Decimal(v)
    return None


def review_status(body):
    ok, v = parse(body)
    if not ok or not isinstance(v, dict):
        return "malformed", None
    if any(k not in v for k in ("book_id", "review_text", "review_score")):
        return "missing_field", None
    book_id, text, score = v["book_id"], v["review_text"], v["review_score"]
    out_id = out_score = None
    if book_id is not None:
        n = _num(book_id)
        if n is None or n != n.to_integral_value() or not (-(2 ** 63) <= int(n) < 2 ** 63):
            return "bad_value", None
        out_id = int(n)
    if score is not None:
        n = _num(score)
        if n is None or not math.isfinite(float(n)):
            return "bad_value", None
        out_score = float(n)
    if not is_text(text):
        return "bad_value", None
    return "ok", (out_id, text, out_score)


def patch_content(body):
    """(status ignoring existence, {column: value}) of one change request."""
    ok, v = parse(body)
    if not ok or not isinstance(v, dict):
        return "malformed", None
    if not v:
        return "empty_patch", None
    if "book_id" in v:
        return "immutable_key", None
    if any(k not in TEXT for k in v):
        return "unknown_field", None
    if any(not is_text(x) for x in v.values()):
        return "bad_value", None
    return "ok", dict(v)


def replay(folder, until=None):
    """Walk adds, patches and removals in receipt order over the stored catalogue.

    Returns (final books {id: [4 values]}, outcomes {seq: (kind, book_id, outcome)},
    versions {id: [(valid_from, values, removed_at)]}).
    """
    stored = rows(folder, "books")
    books = {b["book_id"]: [b[c] for c in TEXT] for b in stored}
    versions = {i: [[None, list(v), None]] for i, v in books.items()}
    next_id = max(books, default=0) + 1
    events = []
    for kind, table in (("book", "book_requests"), ("patch", "patch_requests"), ("delete", "delete_requests")):
        for r in distinct(rows(folder, table)):
            events.append((r["received_at"], r["seq"], kind, r))
    events.sort(key=lambda e: (e[0], e[1]))
    outcomes = {}
    for at, seq, kind, r in events:
        if until is not None and at > until:
            continue
        if kind == "book":
            status, values = book_status(r["body"])
            if status == "ok":
                books[next_id] = list(values)
                versions[next_id] = [[at, list(values), None]]
                outcomes[seq] = (kind, next_id, "ok")
                next_id += 1
            else:
                outcomes[seq] = (kind, None, status)
        elif kind == "patch":
            status, change = patch_content(r["body"])
            bid = r["book_id"]
            if status != "malformed" and bid not in books:
                status = "not_found"
            if status == "ok":
                for c, value in change.items():
                    books[bid][TEXT.index(c)] = value
                versions[bid][-1][2] = at
                versions[bid].append([at, list(books[bid]), None])
            outcomes[seq] = (kind, bid, status)
        else:
            bid = r["book_id"]
            if bid in books:
                del books[bid]
                versions[bid][-1][2] = at
                versions[bid][-1].append(True)
                outcomes[seq] = (kind, bid, "ok")
            else:
                outcomes[seq] = (kind, bid, "not_found")
    return books, outcomes, versions


def known_work(body):
    ok, top = parse(body)
    if not ok or top is None or isinstance(top, (bool, int, Decimal)):
        return None, "bad_response"
    if isinstance(top, str) and "docs" in top or isinstance(top, list) and any(v == "docs" for v in top):
        return None, "bad_response"
    if not isinstance(top, dict) or "docs" not in top:
        return None, "ok"
    docs = top["docs"]
    if docs is None or isinstance(docs, (bool, int, Decimal)):
        return None, "bad_response"
    if len(docs) == 0:
        return None, "ok"
    if not isinstance(docs, list) or not isinstance(docs[0], dict):
        return None, "bad_response"
    first = docs[0]
    if "title" not in first:
        return "Unknown", "ok"
    title = first["title"]
    if title is None or isinstance(title, str):
        return title, "ok"
    return json.dumps(title, separators=(",", ":"), ensure_ascii=False, default=_plain), "ok"


def _plain(v):
    return float(v) if v != v.to_integral_value() else int(v)


def author_summary(body):
    ok, top = parse(body)
    if not ok or not isinstance(top, dict):
        return None, "bad_response"
    query = top.get("query")
    if not isinstance(query, dict) or not isinstance(query.get("pages"), dict):
        return None, "bad_response"
    pages = query["pages"]
    if not pages:
        return "Summary not found.", "ok"
    page = next(iter(pages.values()))
    if page in (None, {}, [], "", 0, False):
        return "Summary not found.", "ok"
    if isinstance(page, dict):
        if "extract" in page:
            return page["extract"], "ok"
    return None, "bad_response"


def latest(folder, table, extract):
    best = {}
    for r in rows(folder, table):
        if r["name"] not in best or r["fetched_at"] > best[r["name"]]["fetched_at"]:
            best[r["name"]] = r
    return {n: (r["fetched_at"].replace(tzinfo=None),) + extract(r["body"]) for n, r in best.items()}


def author_info(folder, name, works, summaries):
    if name is None:
        return None, None, "missing_name"
    if name not in works or name not in summaries:
        return None, None, "no_response"
    (_, work, ws), (_, summary, ss) = works[name], summaries[name]
    if ws != "ok" or ss != "ok":
        return None, None, "bad_response"
    return work, summary, "ok"
