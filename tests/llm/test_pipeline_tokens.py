import base64

import numpy as np

import corpus_pipeline


def test_tokens_decode_with_one_python_step_at_a_time(spark, monkeypatch):
    # A made-up vocabulary: every byte, and two pairs of letters.
    tokens = [*(bytes([b]) for b in range(256)), b"ab", b"cd"]
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens))
    monkeypatch.setattr(corpus_pipeline, "tokenizer_file", lambda name: ranks)
    docs = spark.createDataFrame([(1, "a", "abcd é"), (2, "b", None), (3, None, "")], "doc_id long, source string, text string")
    found = corpus_pipeline.tokens(spark, docs, "")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    got = {r.doc_id: (r.source, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.decodes) for r in found.collect()}
    assert got == {1: ("a", 5, [256, 257, 32, 0xC3, 0xA9], True), 2: ("b", 0, [], True), 3: (None, 0, [], True)}
