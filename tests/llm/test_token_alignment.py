"""Token alignment against a plain comparison of all tokens.  All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelflow.llm import token_alignment
from reelflow.llm.perfect_hash import PerfectHash
from reelflow.llm.queries import tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _spans(tokens):
    end = 0
    for i, data in tokens:
        yield i, end, end + len(data)
        end += len(data)


def _tokens(text, first, second):
    """Ids with first and last byte, from the tokenizers' own libraries."""
    if not text:
        return [], []
    letters = token_alignment.byte_letters()
    a = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
    b = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    b = [(i, bytes.fromhex(p[3:5]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
    if {b"".join(t for _, t in x) for x in (a, b)} != {(" " + text).encode()}:
        return [], []
    return list(_spans(a)), list(_spans(b))


def _expected(rows):
    first, second = Tokenizer.from_str(tokenizer_file(FILES[0]).decode()), sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(FILES[1]))
    first.encode_special_tokens = True
    tokens = [_tokens(text, first, second) for _, text in rows]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    counts = Counter(pair for found in links for pair in set(found))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(n, best.get(i, 0))
    result = []
    for (doc_id, _), (a, b), found in zip(rows, tokens, links):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = []
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, e in x if start <= s and e <= end) for x in (a, b)))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        result.append((doc_id, len(a), len(b), len(groups), len(found), sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found), digest))
    return Counter(result)


def _rows():
    rng = random.Random(4)
    texts = ["", None, " ", "  two  spaces ", "a▁b", "<|endoftext|> <s></s><unk>", "漢字 ①ﬁ é", "\x00\n\t", "don't", "z" * 500, "🙂🙃" * 3]
    texts += ["".join(rng.choice(["the ", "token", "isation", "é", "漢", "\n", " 12", "XyZ", "🙂", "<s>"]) for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    return [*enumerate(texts), (3, texts[3]), (3, texts[3]), (None, texts[20])]


@pytest.mark.parametrize(("table", "fan", "tasks"), [(1 << 22, 16, 3), (150, 2, 9)])
def test_equals_a_comparison_of_all_tokens(spark, monkeypatch, table, fan, tasks):
    monkeypatch.setattr(token_alignment, "TABLE_PAIRS", table)
    monkeypatch.setattr(token_alignment, "FAN_IN", fan)
    rows = [(i, t, 1, "x") for i, t in _rows()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, id int, shard string").repartition(tasks)
    got = token_alignment.align_tokens(documents, *map(tokenizer_file, FILES))
    assert Counter(map(tuple, got.collect())) == _expected(_rows())


def test_without_tokens(spark):
    documents = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    for table, count in ((documents, 2), (documents.limit(0), 0)):
        got = token_alignment.align_tokens(table, *map(tokenizer_file, FILES)).collect()
        assert len(got) == count and {tuple(r)[1:] for r in got} <= {(0,) * 6 + ("",)}


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    table = PerfectHash(keys)
    assert sorted(table.numbers(keys)) == list(range(len(keys)))
    assert (table.keys[table.numbers(keys)] == keys).all() and (table.numbers(keys[:99] + 1) == -1).all()
    assert len(PerfectHash(keys[:0]).numbers(keys)) == len(keys)
