"""Sentence pieces against the library, on texts made up for the tests."""

import random

import pytest

from cratedig.llm import sentence_pieces

ODD = [
    "", None, " ", "   ", "\n\n a", "a  b   c \t d\n", "a" * 50, "日本語 テキスト", "naïve café ", "▁x ▁▁ ", "<s></s><unk><0x41>", "\x00\x01",
    "=" * 40, "😀 x", "é", "�",
]


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=sentence_pieces.default_model())


def check(spark, library, texts, end):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, ids string")
    coded = docs.select("doc_id", sentence_pieces.encoded(spark, "text", end=end).alias("pieces"))
    rows = coded.withColumn("back", sentence_pieces.decoded(spark, "pieces")).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows, strict=True):
        want = library.encode(text or "", add_eos=end, num_threads=1)
        assert (row.pieces, row.back) == (want, library.decode(want))


@pytest.mark.parametrize("end", [True, False])
def test_pieces_equal_the_library_and_decode_back(spark, library, end):
    rng = random.Random(5)
    noise = ["".join(rng.choice("aabbcdest'' \n\t é日1! lrvm-=_▁") for _ in range(rng.randrange(60))) for _ in range(2000)]
    vocabulary = [library.id_to_piece(n).replace("▁", " ") for n in range(259, 32000)]
    joined = ["".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 8))) for _ in range(4000)]
    check(spark, library, ODD + noise + joined, end)


def test_very_long_texts_equal_the_library(spark, library):
    rng = random.Random(6)
    long_word = "".join(rng.choice("abcdefgh") for _ in range(200_000))
    many_words = " ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(350_000))
    check(spark, library, [long_word, many_words, "ab" * 100_000, " " * 100_000, "x", "x"], True)


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(sentence_pieces.decoded(spark, sentence_pieces.encoded(spark, "text"))).count() == 0


def test_models_that_change_texts_are_refused():
    with pytest.raises(ValueError, match="merge-type"):
        sentence_pieces.Pieces(b"")
