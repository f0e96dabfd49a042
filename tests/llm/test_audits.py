"""The filter and source audits against plain Python versions, on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pandas as pd

from chatpulse.llm import divergence, filters

# Columns beside the named ones clash with names that the audits use themselves.
DOCS = "doc_id long, text string, lang string, source string, part string, failed string, term string, count long"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "mine", "E", "x", 7) for row in rows], DOCS)


def invented(count: int = 120):
    """Made-up documents of two languages and four sources: copies, capitals, symbols, nulls, an empty and a long text."""
    draw, rows = random.Random(5), []
    for doc_id in range(count):
        words = ["".join(draw.choices("abcdé", k=draw.randint(1, 3))) for _ in range(draw.choice((3, 150, 250, 260)))]
        text = draw.choice((" ", "\t", ", ")).join(words) + draw.choice(("", "", " 5 $", " ABC" * 9))
        rows.append((doc_id * 3 % 101 + 200 * (doc_id // 101), text, draw.choice(("de", "de", "fr")), draw.choice(("web", "web", "news", "books", "ä"))))
    same = rows[0][1]
    rows += [(1000 + k, same, "de", "web") for k in range(30)]
    return rows + [(2000, None, None, None), (2001, "", "de", "empty"), (2002, "", "fr", "web"), (2003, "Äb ab AB " * 9000, "xx", "web")]


def test_filter_audit_follows_every_order(spark):
    rows = invented()
    marks = {row[0]: (k % 3 == 0, k % 5 == 0) for k, row in enumerate(rows) if k % 2}
    labels = spark.createDataFrame([(k, int(a), int(b)) for k, (a, b) in marks.items()] + [(5000, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")

    seen, expected, shapley = set(), defaultdict(lambda: [0] * 6), Counter()
    for doc_id, text, _, source in sorted(rows, key=lambda row: row[0]):
        text, part = text or "", source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)}
        fails |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        good, toxic = marks.get(doc_id, (False, False))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                removed = fails[letter] and not gone
                counts = (not (gone or removed), removed, fails[letter] and gone, fails[letter] and sum(fails.values()) == 1, removed and good, removed and toxic)
                gone |= removed
                row = expected[part, "".join(order), step]
                row[:] = [a + b for a, b in zip(row, counts)]
                shapley[part, letter] += removed
    expected = {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}

    found = filters.filter_interactions(documents(spark, rows), labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected
    assert len(found) == 600 * len({row[3] or "" for row in rows})
    assert filters.filter_interactions(documents(spark, []), labels).count() == 0


def plain_divergence(rows, min_documents, top):
    """The audit's definition, term by term."""
    term, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {code: code + 32 for code in range(65, 91)}
    uses, held, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        found = term.findall((text or "").translate(lower))
        uses[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_documents]
        groups = {source: count for (of, source), count in uses.items() if of == lang}

        def share(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        shares, whole = {source: share(count) for source, count in groups.items()}, share(sum(groups.values(), Counter()))
        for source, own in shares.items():
            pairs = sorted((-sum(abs(own[t] - other[t]) for t in kept), name.encode()) for name, other in shares.items() if name != source)
            terms = sorted((whole[t] - own[t], t.encode()) for t in kept if groups[source][t] and own[t] > whole[t])[:top]
            out |= {(lang, source, part, item.decode(), -value, rank) for part, items in (("pair", pairs), ("term", terms)) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_source_audit_equals_its_definition(spark, monkeypatch):
    monkeypatch.setattr(divergence, "STRETCH", 50)
    rows = invented()
    for least, top in ((8, 5), (1, 50), (10_000, 50)):
        found = divergence.source_divergence(documents(spark, rows).repartition(3), least, top).collect()
        assert {tuple(r) for r in found} == plain_divergence(rows, least, top)
        assert len(found) == len({tuple(r) for r in found})
    assert divergence.source_divergence(documents(spark, [])).count() == 0


def test_shares_are_exact_for_large_counts():
    count, total = 8_123_456_789_012_345, 8_999_999_999_999_999
    assert divergence.shares(pd.Series([count]).to_numpy(), pd.Series([total]).to_numpy()).tolist() == [1 + 10**9 * count // total]


def test_bands_of_parts_hold_the_band_of_all():
    draw = random.Random(3)
    rows = pd.DataFrame({"term": [f"{k:04}" for k in range(1500)], "count": [draw.randint(1, 40) for _ in range(1500)], "total": [draw.randint(40, 90) for _ in range(1500)]})
    dominated = [sum(o.count >= r.count and o.total <= r.total for o in rows[: r.Index].itertuples()) for r in rows.itertuples()]
    whole = divergence.skyband(rows, 3)
    assert whole.term.tolist() == [term for term, n in zip(rows.term, dominated) if n < 3]
    parts = pd.concat([divergence.skyband(rows[k::4], 3) for k in range(4)])
    assert divergence.skyband(parts, 3).term.tolist() == whole.term.tolist()
