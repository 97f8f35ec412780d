"""Token ids equal the tokenizer's ids of whole texts, and decoding restores the bytes."""

import os

import pytest

from feedpulse.llm import tokens

ODD = [None, "", " ", "don't  stop\n\n\tnow ", "naïve 東京 123,456  x  \x1c y", "x" * 5000, " " * 3000 + "a", "a b\r\nc " * 900, "🙂" * 700]


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS))


def test_parts_give_the_ids_of_the_whole_text(ranks):
    whole = tokens.encoder(ranks)
    for text in ODD[1:]:
        for size in (1, 7, 100):
            cut = list(tokens.parts(text, size))
            assert "".join(cut) == text
            assert [i for p in cut for i in whole.encode_ordinary(p)] == whole.encode_ordinary(text)


def test_round_trip_with_clashing_columns(spark, ranks):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)] * 2, "doc_id long, text string, ids string")
    coded = tokens.encode(docs, ranks)
    got = tokens.decode(coded, ranks).collect()
    whole = tokens.encoder(ranks)
    assert len(got) == 2 * len(ODD)
    for r in got:
        text = ODD[r.doc_id] or ""
        assert r.ids == whole.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert tokens.encode(docs.limit(0), ranks).count() == 0
