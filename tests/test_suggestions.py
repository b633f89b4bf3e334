"""Similar books, title completion, corrected names and look-ups at their time against plain Python."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

import brute
from bookshelf.operators import completion, spelling
from bookshelf.plans import queries


def _norm(text):
    return " ".join(unicodedata.normalize("NFKC", text or "").casefold().split())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def books(base):
    return sorted(brute.rows(base, "books"), key=lambda b: b["book_id"])


def test_similar_books_reach_nearly_all_of_the_best_similarity(spark, base, books):
    words = {}
    for b in books:
        found = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in _norm(b["summary"])).split()
        if found:
            words[b["book_id"]] = Counter(found)
    having = Counter(w for c in words.values() for w in c)
    place, row = {w: i for i, w in enumerate(having)}, {b: i for i, b in enumerate(words)}
    matrix = np.zeros((len(words), len(having)))
    for b, counts in words.items():
        for w, n in counts.items():
            matrix[row[b], place[w]] = n * math.log(len(words) / having[w])
    size = np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix /= np.where(size > 0, size, 1)
    true = matrix @ matrix.T
    group = {b["book_id"]: (_norm(b["title"]), _norm(b["author"])) if _norm(b["title"]) and _norm(b["author"]) else b["book_id"]
             for b in books}
    allowed = np.array([[group[a] != group[b] for b in words] for a in words])
    best = np.sort(np.where(allowed, true, 0), axis=1)[:, -5:].sum()
    reached, ranks = 0.0, defaultdict(list)
    for r in queries.similar_books(spark, base).orderBy("book_id", "rank").collect():
        value = true[row[r.book_id], row[r.similar_book_id]]
        assert allowed[row[r.book_id], row[r.similar_book_id]] and r.similarity == pytest.approx(value, abs=1e-6)
        reached += value
        ranks[r.book_id].append((r.rank, -r.similarity, r.similar_book_id))
    assert reached >= 0.97 * best
    for found in ranks.values():
        assert [n for n, _, _ in found] == list(range(1, len(found) + 1)) and len(found) <= 5
        assert [f[1:] for f in found] == sorted(f[1:] for f in found) and len({f[2] for f in found}) == len(found)


def test_titles_are_completed_from_the_stored_table(spark, base, books):
    scores = {r.book_id: r.average_score for r in queries.books_with_scores(spark, base).collect()}
    starts = defaultdict(list)
    for b in books:
        title = _norm(b["title"])
        score = scores[b["book_id"]]
        for n in range(1, len(title) + 1):
            starts[title[:n]].append((score is None, -(score or 0), b["book_id"]))
    best = {start: [i for *_, i in sorted(found)[:5]] for start, found in starts.items()}
    listed = {s: ids for s, ids in best.items() if len(s) == 1 or best[s[:-1]] != ids}
    table = queries.title_completion(spark, base).cache()
    got = defaultdict(dict)
    for r in table.collect():
        got[r.beginning][r.rank] = r.book_id
    assert {s: [ids[n] for n in sorted(ids)] for s, ids in got.items()} == listed
    title = next(t for t in map(lambda b: _norm(b["title"]), books) if " " in t)
    word = title.split()[0]
    for typed in (title[:1], title, word, f" {word.upper()}  ", title + "☃", "", " "):
        text = _norm(typed) + (" " if _norm(typed) and typed[-1].isspace() else "")
        found = completion.complete_title(table, typed).orderBy("rank").collect()
        assert [r.book_id for r in found] == best.get(text, [])


def _distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_names_within_two_edits_are_found(spark):
    long_name = "archibald of the very long name and several places by the sea"
    authors = ["Ann", "Al", "A", "José  Muñoz", "\U0001f600\U0001f600\U0001f600", long_name, long_name[:33], long_name[:35], None, " "]
    names = ["an", "b", "xyz", "Anna B", "jose munoz", "josé munoz", "\U0001f600", "ANN", None, "", "ab", long_name[2:], long_name[:-2],
             "x" + long_name + "y", long_name.replace("very", "vary").replace("sea", "see"), long_name[:31], long_name[:34],
             long_name[1:33], "x" + long_name[:34], long_name[:20] + long_name[23:]]
    found = spelling.corrections(spark.createDataFrame([(n,) for n in names], "name string"),
                                 spark.createDataFrame([(a,) for a in authors], "author string"))
    known = {_norm(a) for a in authors} - {""}
    expected = {(n, a, _distance(_norm(n), a)) for n in names if _norm(n) and _norm(n) not in known for a in known
                if _distance(_norm(n), a) <= 2}
    rows = list(map(tuple, found.collect()))
    assert set(rows) == expected and len(rows) == len(expected)


def test_lookups_are_answered_as_of_their_time(spark, base):
    works, summaries = defaultdict(dict), defaultdict(dict)
    for table, found, extract in (("work_responses", works, brute.known_work), ("summary_responses", summaries, brute.author_summary)):
        for r in brute.rows(base, table):
            found[r["name"]][r["fetched_at"].replace(tzinfo=None)] = extract(r["body"])
    expected = {}
    for r in brute.distinct(brute.rows(base, "author_lookups")):
        at = r["received_at"].replace(tzinfo=None)
        times = [max((t for t in found.get(r["name"], ()) if t <= at), default=None) for found in (works, summaries)]
        answers = [found[r["name"]][t] if t else None for found, t in zip((works, summaries), times)]
        status = "missing_name" if r["name"] is None else "no_response" if None in answers else \
            "ok" if all(s == "ok" for _, s in answers) else "bad_response"
        expected[r["seq"]] = (at, r["name"], *times, *([v for v, _ in answers] if status == "ok" else [None, None]), status)
    rows = queries.author_answers_at_lookup(spark, base).collect()
    assert {r.seq: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
