"""The filter audit against a plain walk through all orders.  All texts are made up."""

import random
import re
from collections import Counter
from itertools import permutations

from reelflow.llm import filter_audit


def _fails(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
    }


def _expected(rows, labels):
    least, result = {}, {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, source in rows:
        failed = _fails(text or "")
        failed["E"] = i is not None and i > least[text or ""]
        good, toxic = labels.get(i, (0, 0))
        for order in permutations("ABCDE"):
            there = True
            for step, name in enumerate(order, 1):
                row = result.setdefault((source or "", "".join(order), step), Counter())
                hit = there and failed[name]
                row["kept"] += there and not hit
                row["removed"] += hit
                row["redundant"] += failed[name] and not there
                row["unique_fails"] += failed[name] and sum(failed.values()) == 1
                row["good_lost"] += hit and good == 1
                row["toxic_lost"] += hit and toxic == 1
                there = there and not hit
    total = Counter()
    for (part, order, step), row in result.items():
        total[part, order[step - 1]] += row["removed"]
    return {k: (*(r[c] for c in filter_audit.COUNTS[:-1]), total[k[0], k[1][k[2] - 1]]) for k, r in result.items()}


def _rows():
    rng = random.Random(2)
    texts = ["", None, "a b\u000bc", "x " * 3000, "Ab " * 60, " ".join(f"w{k}" for k in range(60)), "\x1c".join("ab" for _ in range(60))]
    for _ in range(40):
        words = [rng.choice(["w", "W", "é", "#"]) + str(rng.randrange(rng.choice([30, 3000]))) for _ in range(rng.choice([20, 49, 50, 90]))]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(w if rng.random() < 0.1 else w.strip("#W") for w in words))
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None])) for i in range(150)]
    # Ids and whole rows that occur more than once, and rows without an id.
    return rows + rows[:5] + [(3, texts[5], "a"), (None, texts[5], "a"), (None, texts[5], "a")]


def test_equals_a_walk_through_all_orders(spark):
    rng = random.Random(3)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    documents = spark.createDataFrame([(*r, 1, "x") for r in _rows()], "doc_id long, text string, source string, mask int, part string")
    judged = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(documents, judged).collect()}
    assert got == _expected(_rows(), labels) and len(got) == 3 * 600


def test_without_documents_or_labels(spark):
    documents = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(documents, labels).count() == 600
