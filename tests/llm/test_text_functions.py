"""Per-text operators against public tokenizers and plain models.

All texts, credentials included, are made up for the tests.
"""

import math
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from reelflow.llm import bpe_codec, language_id, secret_scan, token_counts
from reelflow.llm.queries import tokenizer_file
from reelflow.llm.text_arrays import shingle_hashes

ODD_TEXTS = [None, "", " ", "a  b ", "\n\t\x00", "don't stop", "漢字 ①ﬁ é", "▁x <s> </s>", "a" * 3000, "x y " * 500]


def _random_texts(count, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choice(" aethn▁\n\té漢<s>0'  ") for _ in range(rng.randrange(40))) for _ in range(count)]


def test_token_counts_equal_the_library():
    model = tokenizer_file("piece_bpe_32k.model")
    counter = token_counts.TokenCounter(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in ODD_TEXTS[1:] + _random_texts(2000):
        expected = len(library.encode(text))
        assert counter.count(text) == expected
        assert counter.count(text, chunk_chars=3) == expected


@pytest.mark.parametrize("text", ["a" * 10**6, " " * 10**6, "-" * 10**6 + " end " + "ab" * 10**5])
def test_long_texts_without_a_break_are_counted(text):
    model = tokenizer_file("piece_bpe_32k.model")
    expected = len(sentencepiece.SentencePieceProcessor(model_proto=model).encode(text))
    counter = token_counts.TokenCounter(model)
    assert counter.count(text) == expected == counter.count(text, chunk_chars=1000)


def test_states_are_bounded_inside_a_text(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    model = tokenizer_file("piece_bpe_32k.model")
    text = " ".join(_random_texts(300))
    expected = len(sentencepiece.SentencePieceProcessor(model_proto=model).encode(text))
    assert token_counts.TokenCounter(model).count(text, chunk_chars=20) == expected


def test_byte_bpe_equals_the_library_and_decodes():
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    encoder, decoder = bpe_codec.Encoder(content), bpe_codec.Decoder(content)
    library = tiktoken.Encoding("test", pat_str=bpe_codec.SPLIT_PATTERN, mergeable_ranks=bpe_codec.read_ranks(content), special_tokens={})
    for text in ODD_TEXTS[1:] + _random_texts(2000):
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert decoder.decode(ids) == text.encode()


def test_columns_take_nulls_and_empty_tables(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    ranks, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    counted = df.withColumn("n", token_counts.token_count(F.col("text"), model))
    rows = bpe_codec.decode(bpe_codec.encode(counted, ranks), ranks).collect()
    assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in ODD_TEXTS]
    assert rows[0].n == rows[1].n == 0
    assert df.limit(0).select(secret_scan.find_secrets(F.col("text"))).count() == 0


def test_window_entropy_equals_a_recount():
    rng = random.Random(1)
    text = "".join(rng.choice("abcdef0123") for _ in range(90))
    for start, bits in secret_scan.window_bits(text, 24):
        counts = Counter(text[start : start + 24]).values()
        assert bits == pytest.approx(-sum(n / 24 * math.log2(n / 24) for n in counts))


def test_secrets_of_known_shapes_and_random_strings():
    random_string = "q7Zt0LmX4vR9sKd2HwPb6YcE1nGu8AfJ"
    text = f'é Password: "hunter22" token=abc AKIA{"Z9" * 10} {"0af3" * 6} key {random_string}'
    found = secret_scan.findings(text)
    assert [(kind, text[a:b]) for kind, a, b, _ in found] == [
        ("assign", 'Password: "hunter22'),
        ("access", "AKIA" + "Z9" * 10),
        ("hex", "0af3" * 6),
        ("entropy", random_string),
    ]


@pytest.mark.parametrize(
    "harmless",
    ["550E8400-E29B-41D4-A716-446655440000", "donaudampfschifffahrtsgesellschaft", "2024-01-01-2024-12-31-000000", "a/path/to/some/page/2024/index", "", None],
)
def test_harmless_strings_are_left_alone(harmless):
    assert secret_scan.findings(harmless) == []


@pytest.mark.parametrize("digits", ["abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"])
def test_random_keys_of_one_case_are_found(digits):
    rng = random.Random(4)
    keys = ["".join(rng.choices(digits, k=40)) for _ in range(500)]
    assert sum(any(f[0] == "entropy" for f in secret_scan.findings(key)) for key in keys) >= 475


@pytest.mark.parametrize(
    "name",
    ["customer_address_line2_postcode", "monthly_report_2024q3_final_v2", "MAX_RETRIES_HTTP2_CONNECTION_V3", "sha256_of_utf8_encoded_documents", "internationalization18n2024"],
)
def test_names_with_numbers_are_left_alone(name):
    assert secret_scan.findings(name) == []


def test_languages(spark):
    words = {"en": "the cat and the dog went home with them", "de": "der hund und die katze gingen nach hause"}
    rng = random.Random(2)
    rows = [(i, lang, " ".join(rng.choices(words[lang].split(), k=8))) for i in range(60) for lang in words]
    rows += [(900, None, "the dog"), (901, "en", None)]
    df = spark.createDataFrame(rows, "id long, lang string, text string")
    model = language_id.train(df)
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame([("the home",), ("die katze",), ("123 !",), ("",), (None,), ("der hund " * 9000,)], "text string")
    got = [tuple(r.language) for r in language_id.predict(asked, F.col("text"), model).collect()]
    assert [lang for lang, _ in got] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= score <= 1 for _, score in got)
    nothing = language_id.train(df.limit(0))
    assert nothing.languages == [] and nothing.predict(["the dog"]).lang_pred.tolist() == ["und"]


def test_shingles_equal_sets_of_words():
    texts = ["a b c d", "A, b! c d", "", "a", "b c d a b c d", "..."]
    hashes, owner = shingle_hashes(texts, 3)
    sets = [set(hashes[owner == k].tolist()) for k in range(len(texts))]
    assert sets[0] == sets[1] and sets[2] == sets[5] == set()
    assert [len(s) for s in sets] == [2, 2, 0, 1, 4, 0]
    assert len(sets[0] & sets[4]) == 2


def test_a_long_embedded_file_is_scanned():
    """One string of a million random characters, as of a file in base64."""
    rng = random.Random(14)
    text = "x " + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=10**6))
    found = secret_scan.findings(text)
    assert all(kind in ("entropy", "assign", "hex", "access") for kind, *_ in found)
    assert sum(end - start for kind, start, end, _ in found if kind == "entropy") >= 0.99 * 10**6
