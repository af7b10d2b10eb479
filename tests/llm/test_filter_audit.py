"""The audit of filter orders against running every order filter by filter."""

from __future__ import annotations

import re
from itertools import permutations

from tessera.llm.filter_audit import audit_filters, document_failures, lattice_edges

LONG = " ".join(f"w{i}" for i in range(60))
# Made-up texts that fail none, one or several of the filters.
TEXTS = [None, "", "few words", LONG, LONG, LONG + " $", "same " * 80, "SHOUT " * 70, LONG.upper(), LONG + " |", LONG, "few words", "é" * 30_000, LONG + "\x0b#"]


def audited_by_hand(rows, good, toxic):
    """Apply the filters of every order one after the other."""
    def fails(i, text, name):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(j < i and text == other for j, _, other in rows),
        }[name]

    failing = {(i, name): fails(i, text, name) for i, _, text in rows for name in "ABCDE"}
    out = {}
    for part in {p for _, p, _ in rows}:
        ids = [i for i, p, _ in rows if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if failing[i, name]]
                left = [i for i in left if not failing[i, name]]
                total[name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(failing[i, name] for i in ids) - len(gone),
                    sum(failing[i, name] and not any(failing[i, o] for o in "ABCDE" if o != name) for i in ids),
                    len(good & set(gone)),
                    len(toxic & set(gone)),
                )
        for key in out:
            if key[0] == part:
                out[key] += (total[key[1][key[2] - 1]],)
    return out


def test_every_order_matches_filtering_step_by_step(spark):
    rows = [(i, "ab"[i % 2] if i % 5 else None, t, "x", "y") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, failed string, digest string")
    # A repeated row and one with nulls in the labels.
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (6, 0, 1), (10, 1, 1), (5, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(document_failures(docs, labels), "ABCDE").collect()
    expected = audited_by_hand([(i, p or "", t or "") for i, p, t, *_ in rows], {4, 10}, {6, 10})
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
    assert len(found) == 3 * 600


def test_repeated_rows_are_no_copies_and_no_rows_give_no_parts(spark):
    rows = [(7, "a", LONG), (7, "a", LONG), (None, "a", LONG), (8, "a", LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    failures = {r.failed: r.documents for r in document_failures(docs, labels).collect()}
    assert failures == {"": 3, "E": 1}
    assert audit_filters(document_failures(docs.limit(0), labels), "ABCDE").count() == 0


def test_each_filter_is_added_once_in_every_order():
    edges = lattice_edges("ABCDE")
    assert len(edges) == 80
    assert all(sum(n for _, following, n in edges if following == name) == 120 for name in "ABCDE")
