import hashlib
import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from blotter.llm.pieces import decode_pieces, default_model, encode_texts, encoding_digests

TEXTS = ["", None, " two  spaces\tand tab ", "é😀 mixed ٣\n\nlines", "same", "same", "x" * 3000, "\u0000 <s> </s>", "ﬁne  Ｔext ", "a \u2581 b\u2581c end"]


@pytest.fixture(params=["spaces kept", "spaces trimmed"])
def model_path(request, tmp_path):
    """The public model, and a variant whose normaliser moves characters."""
    if request.param == "spaces kept":
        return default_model()
    with open(default_model(), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "trimmed.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_ids_and_spans_equal_the_library(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = encode_texts(df, model_path).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        expected = library.encode(text or "", return_type="proto").pieces
        assert row.pieces.ids == [p.id for p in expected]
        source = (text or "").encode()
        covered = b"".join(source[a:b] for a, b in zip(row.pieces.starts, row.pieces.ends))
        assert covered.replace(b" ", b"") == source.replace(b" ", b"")
        if all(p.surface for p in expected):
            assert row.pieces.starts == [p.begin for p in expected]
            assert row.pieces.ends == [p.end for p in expected]


def test_round_trip_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "a b", 5, "old")], "doc_id long, text string, ids long, pieces string")
    encoded = encode_texts(df, default_model())
    assert encoded.columns == ["doc_id", "text", "ids", "pieces"]
    decoded = decode_pieces(encoded.selectExpr("doc_id", "pieces.ids as ids"), default_model())
    assert decoded.first().decoded == "a b"


def test_digests(spark):
    df = spark.createDataFrame([(1, " a\n b"), (2, None)], "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rows = {r.doc_id: r for r in encoding_digests(df, default_model()).collect()}
    ids = library.encode(" a\n b")
    assert rows[1].n_tokens == len(ids) and rows[2].n_tokens == 0
    assert rows[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b" a\n b").hexdigest()
    assert rows[2].ids_sha256 == rows[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert encoding_digests(df.limit(0), default_model()).count() == 0


def test_model_folder_is_named_by_the_environment():
    assert default_model().startswith(os.environ["TOKENIZER_DIR"])
